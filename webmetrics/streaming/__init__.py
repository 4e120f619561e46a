"""Structured Streaming jobs over landed tables."""
