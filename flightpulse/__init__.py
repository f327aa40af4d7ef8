"""Streaming ingestion, table maintenance and analytics for aircraft position reports on Spark."""

__version__ = "0.1.0"
