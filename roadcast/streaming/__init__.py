"""Structured Streaming jobs: zone table streams, resumable ingest and live monitors."""
