"""Column expressions for string parsing and exact arithmetic."""
