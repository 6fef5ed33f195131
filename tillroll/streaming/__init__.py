"""Incremental feed processing with Structured Streaming."""
