"""Column expressions shared by all operators: KPI parts, rounding and clock arithmetic."""
