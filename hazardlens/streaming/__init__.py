"""Structured Streaming versions of ingestion and of the running counters."""
