"""Structured Streaming jobs: ingest, running profiles, upserts and online training."""
