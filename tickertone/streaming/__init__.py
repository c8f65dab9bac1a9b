"""Structured Streaming jobs that incrementally update keyed tables."""
