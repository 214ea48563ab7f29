"""Structured Streaming jobs: bronze ingestion and incremental consumers of it."""
