"""Column expressions shared by the analyses: exact rounding, dates, business rules."""
