"""Ingest CSV deliveries under different validation policies, and store extracts."""
