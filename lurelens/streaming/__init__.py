"""Structured Streaming jobs over the feed of new posts."""
