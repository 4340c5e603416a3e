"""Structured Streaming jobs that keep the index and counts current."""
