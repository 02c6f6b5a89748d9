"""Read-only data quality checks and reconciliation of staged rows and stored tables."""
