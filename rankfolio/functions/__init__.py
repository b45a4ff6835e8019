"""Column expressions for periods, returns, statistics and text, using Spark's built-in functions."""
