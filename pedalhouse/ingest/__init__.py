"""Ingest raw exports as trips: type casting, deduplication, validation and auditing."""
