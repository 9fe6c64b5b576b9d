"""Structured Streaming jobs: continuous ingest, online scoring, staging fill."""
