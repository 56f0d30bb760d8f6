"""Structured Streaming jobs: incremental run logs, means, windows, corrections and file ingest."""
