"""Streaming ingest and running aggregates of till lines."""
