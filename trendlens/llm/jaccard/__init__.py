"""Exact Jaccard similarity join of documents on their word n-grams."""
