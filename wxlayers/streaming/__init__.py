"""Structured Streaming jobs: inbox ingest and live telemetry tables."""
