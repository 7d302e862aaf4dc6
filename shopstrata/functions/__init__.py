"""Column expressions and SQL expression strings shared across jobs."""
