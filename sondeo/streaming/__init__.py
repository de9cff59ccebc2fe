"""Incremental jobs: streaming aggregates, exactly-once ingest and upserts."""
