"""Column expressions for export data, using only Spark built-in functions."""
