"""Readers and writers for CSV, Parquet, stages, versioned tables and scratch space."""
