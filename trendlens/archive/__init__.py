"""Snapshot archive maintenance: data quality checks, loading, upserts, history and export."""
