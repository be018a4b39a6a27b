"""Structured Streaming jobs over the post message feed."""
