"""Column expressions: clear sky, clearness index, calendar terms and helpers."""
