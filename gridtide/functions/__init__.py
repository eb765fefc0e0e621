"""Column expressions for string parsing, timestamp arithmetic and error metrics."""
