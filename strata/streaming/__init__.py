"""Incremental (Structured Streaming) versions of the load and log jobs."""
