"""Structured Streaming jobs: row-wise flags, running counts, live frozen alerts, file ingest."""
