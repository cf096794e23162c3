"""Structured Streaming jobs: ingestion and running reports over unbounded input."""
