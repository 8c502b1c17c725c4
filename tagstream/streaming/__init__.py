"""Structured Streaming jobs over landed post files and post feeds."""
