"""Structured Streaming ingest of the message log into the tables."""
