"""Structured Streaming jobs: the flagship statistics and forecast ingest, kept current as data lands."""
