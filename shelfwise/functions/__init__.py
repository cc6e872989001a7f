"""Column expressions shared by the warehouse jobs."""
