"""Structured Streaming jobs over arriving sales files."""
