"""Structured Streaming ingest and live feeds."""
