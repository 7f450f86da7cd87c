"""Column expressions for batch and streaming DataFrames, using only built-in Spark functions."""
