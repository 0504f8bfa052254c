"""Structured Streaming jobs: de-duplicating ingest and incrementally kept analyses."""
