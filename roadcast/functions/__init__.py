"""Column expressions shared by the operators (JSON, time, geometry, text)."""
