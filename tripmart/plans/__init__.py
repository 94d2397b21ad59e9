"""The queries, each a function of (spark, data_dir) returning a DataFrame, with DuckDB
statements of their results in the matching *_sql modules."""
