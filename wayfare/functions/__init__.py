"""Column expressions shared by the operators (dates, country codes)."""
