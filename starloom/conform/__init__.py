"""Business rules that transform raw extracts into warehouse rows. This package performs no writes."""
