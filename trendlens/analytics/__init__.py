"""Additional analyses beyond the six reports, grouped by topic."""
