"""Incremental jobs: Structured Streaming over the loaded tables, with exactly-once upserts."""
