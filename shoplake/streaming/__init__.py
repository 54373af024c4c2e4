"""Structured Streaming jobs: file ingestion, running counts, de-duplication, upserts and windows."""
