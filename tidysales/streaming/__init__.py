"""Structured Streaming jobs: ingest, dedupe, merge, monitor and clean as rows arrive."""
