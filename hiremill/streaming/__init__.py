"""Structured Streaming form of the batch ingest."""
