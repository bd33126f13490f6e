"""Column expressions composed from Spark's built-in functions. None of them run Python on the executors."""
