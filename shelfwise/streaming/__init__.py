"""Incremental ingest and running aggregates with Structured Streaming."""
