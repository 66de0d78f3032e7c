"""Structured Streaming jobs: landing, deduplication, scoring, rollups and
upserts that keep their tables correct across micro-batches and restarts."""
