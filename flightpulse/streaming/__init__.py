"""Structured Streaming jobs over the report topic."""
