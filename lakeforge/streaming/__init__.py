"""Structured Streaming jobs: continuous bronze ingest, running reason counts, streamed corrections."""
