"""Structured Streaming jobs over landed documents."""
