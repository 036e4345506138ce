"""End-to-end jobs that build, audit and publish a star schema, and refresh the warehouse."""
