"""Column expressions for type conversion and time arithmetic, using only built-in Spark functions."""
