"""Structured Streaming forms of the ingest and control jobs."""
