"""Structured Streaming jobs: ingestion, change feed, enriched feed, alerts and running summaries."""
