"""Byte-pair encoding (BPE): encode text to token ids and decode it back."""
