"""Column expressions: row-level predicates and conversions shared across jobs."""
