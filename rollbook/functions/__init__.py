"""Column expressions for programme data, using only built-in Spark functions."""
