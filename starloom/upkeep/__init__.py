"""Incremental table maintenance and history tracking."""
