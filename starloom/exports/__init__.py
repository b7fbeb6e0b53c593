"""Files and tables exported to downstream systems: dashboard feeds, change files and test extracts."""
