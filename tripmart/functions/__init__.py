"""Column expressions: the trip contract and casts, calendar parts, durations and labels."""
