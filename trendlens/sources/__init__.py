"""Parquet, CSV and JSON readers for snapshots and category lists."""
