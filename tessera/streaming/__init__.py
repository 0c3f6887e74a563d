"""Structured Streaming variants of the crosswalk load and the specimen arrival counts."""
