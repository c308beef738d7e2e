"""Data quality checks and status reports for the lake."""
