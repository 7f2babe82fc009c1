"""Structured Streaming jobs over files arriving in a folder."""
