"""Audit logging for loads and their errors, and operational analysis of the audit tables."""
