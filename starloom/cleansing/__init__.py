"""Cleanse the extract: normalize text, deduplicate, fix spellings, fill missing keys and IDs."""
