"""Column expressions shared by the reports (all built-in Spark functions, no Python UDFs)."""
