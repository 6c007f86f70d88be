"""Column expressions: the row-wise quality rules and text-field parsing."""
