"""Rates, gauges and dashboards computed from container metric samples."""
