"""Machine learning models trained on historical warehouse data and evaluated on later data."""
