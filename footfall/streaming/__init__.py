"""Structured Streaming jobs for ingestion and incremental table updates from the event topic."""
