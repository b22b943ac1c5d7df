"""Warehouse cost and utilization reports."""
