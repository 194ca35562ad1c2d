"""Exact substring deduplication: remove passages that also occur in an earlier document."""
