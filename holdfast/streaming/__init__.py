"""Structured Streaming jobs: dump ingestion, landing dedup, windows and refinement."""
