"""Domain-agnostic DataFrame operators. Callers supply the column names."""
