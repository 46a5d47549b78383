"""Data sources and sinks: topics, databases and Parquet tables."""
