"""Column expressions for CSV records, arrays, timestamps and file paths."""
