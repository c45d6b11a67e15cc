"""Column expressions used by the reports; all are built-in Spark expressions."""
