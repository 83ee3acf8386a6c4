"""Structured Streaming versions of the ingestion, validation and scoring jobs."""
