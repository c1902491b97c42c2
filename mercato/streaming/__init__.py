"""Structured Streaming jobs over the marketplace feeds."""
