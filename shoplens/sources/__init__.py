"""Source tables, declared schemas and storage helpers."""
