"""Column expressions for CSV parsing, date arithmetic and measures."""
