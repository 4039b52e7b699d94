"""Structured Streaming jobs over landed snapshot files and fetched responses."""
