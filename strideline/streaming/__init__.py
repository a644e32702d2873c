"""Structured Streaming versions of validation, curation and landing ingest."""
