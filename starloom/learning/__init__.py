"""Models that impute missing registry data, trained on grouped counts instead of raw rows."""
