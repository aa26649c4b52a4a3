"""Structured Streaming jobs: extract ingestion and the comparison log, exactly once across restarts."""
