"""Column expressions for time buckets, coordinates, strict parsing and usage scoring."""
