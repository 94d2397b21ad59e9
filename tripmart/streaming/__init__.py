"""Structured Streaming jobs over landed monthly files, with exactly-once outputs."""
