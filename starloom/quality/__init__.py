"""Data quality checks and profiling: keys, reconciliation, rules, statistics, drift, feed health."""
