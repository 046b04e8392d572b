"""Column expressions: parsing, pack sizes, calendar labels, rounding and error metrics."""
