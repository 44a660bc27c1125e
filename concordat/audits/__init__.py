"""Data quality checks for issues that need a manual fix before or after a sync."""
