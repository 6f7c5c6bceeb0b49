"""Structured Streaming jobs: incremental ingestion, scoring, series and predictions."""
