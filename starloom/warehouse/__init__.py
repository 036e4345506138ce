"""Load staged files into typed catalog tables, matching columns by name."""
