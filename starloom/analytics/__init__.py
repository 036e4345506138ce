"""Reports built on the star schema: dashboard measures, trends, providers and emissions."""
