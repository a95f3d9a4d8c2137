"""Structured Streaming jobs over the article topic, watched text folders and event streams."""
