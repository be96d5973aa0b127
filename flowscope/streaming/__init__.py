"""Structured Streaming jobs over arriving flow rows."""
