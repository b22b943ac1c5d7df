"""Data quality and reconciliation checks."""
