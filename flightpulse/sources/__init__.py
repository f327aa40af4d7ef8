"""Data sources and sinks: feed snapshots, topics, Parquet tables and databases."""
