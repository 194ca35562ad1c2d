"""Weighted mixing of potentially overlapping data sources."""
