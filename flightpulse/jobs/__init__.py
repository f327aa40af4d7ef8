"""Batch jobs that write tables. Each is safe to retry after a failure."""
