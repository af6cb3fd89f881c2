"""Structured Streaming versions of the ingest and layer jobs."""
