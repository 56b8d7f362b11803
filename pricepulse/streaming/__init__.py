"""Structured Streaming jobs: the fetch-failure monitor and incremental publishes."""
