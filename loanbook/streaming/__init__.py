"""Keeping tables and metrics current as raw rows land: batch-incremental jobs and Structured Streaming."""
