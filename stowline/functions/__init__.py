"""Column expressions for table constraints, text and time."""
