"""Web archives: WARC records in ZIP packages with an embedded index."""
