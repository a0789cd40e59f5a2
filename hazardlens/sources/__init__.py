"""Declared schemas, table loading, ingestion, exports and publishing."""
