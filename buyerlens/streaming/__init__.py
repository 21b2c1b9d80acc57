"""Structured Streaming jobs that keep order and engagement tables current."""
