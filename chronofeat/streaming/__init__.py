"""Structured Streaming jobs: continuous ingest, windowed aggregates, online refresh and snapshots."""
