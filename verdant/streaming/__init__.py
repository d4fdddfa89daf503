"""Structured Streaming jobs over the scene catalogue."""
