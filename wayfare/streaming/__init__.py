"""Structured Streaming jobs over landed files and change feeds."""
