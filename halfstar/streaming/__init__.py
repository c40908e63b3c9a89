"""Structured Streaming jobs over the live rating feed, request log and incoming text files."""
