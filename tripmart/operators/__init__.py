"""Reusable operators: quality rules and audit, graph algorithms, size-checked joins, and
Spark ML training."""
