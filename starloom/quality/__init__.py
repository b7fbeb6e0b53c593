"""Data quality checks on extracts before a load and on the warehouse after it."""
