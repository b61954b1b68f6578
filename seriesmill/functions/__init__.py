"""Column expressions for timestamps, text fields, arrays and seeded random numbers."""
