"""Clickstream reports and audits, implemented as DataFrame transformations."""
