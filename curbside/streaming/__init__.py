"""Structured Streaming jobs over the landing zones."""
