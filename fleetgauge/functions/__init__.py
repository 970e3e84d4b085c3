"""Column expressions: time buckets, number formats, JSON fields, labels and wire formats."""
