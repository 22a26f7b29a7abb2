"""Column expressions, and the few array helpers that run inside tasks."""
