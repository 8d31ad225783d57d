"""Structured Streaming and incremental loads of feed extracts as they arrive."""
