"""Column expressions used across the operators. All are built-in Spark expressions."""
