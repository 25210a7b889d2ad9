"""Structured Streaming jobs that consume the feed of polled responses."""
