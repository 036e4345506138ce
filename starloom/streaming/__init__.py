"""Structured Streaming jobs that consume the CSV landing folder and the change feed."""
