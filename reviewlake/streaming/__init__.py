"""Structured Streaming forms of ingest and running aggregates over arriving rows."""
