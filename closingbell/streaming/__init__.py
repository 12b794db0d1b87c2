"""Structured Streaming ingestion of arriving files."""
