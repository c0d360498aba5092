"""Column expressions for arithmetic, row-wise statistics, CSV parsing and column names."""
