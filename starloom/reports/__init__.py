"""The twelve standard reports, the dashboard metrics derived from them, and report publishing."""
