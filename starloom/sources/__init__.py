"""Data sources and storage: extracts, CSV deliveries and stored tables."""
