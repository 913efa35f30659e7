"""Column expressions, and the small byte-level helpers that run inside tasks."""
