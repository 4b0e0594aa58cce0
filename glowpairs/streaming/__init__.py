"""Structured Streaming jobs: feed ingest, clean-review dedup and live product profiles."""
