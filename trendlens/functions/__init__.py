"""Column expressions: parsing, calendar buckets, tags, ratings and sort orders."""
