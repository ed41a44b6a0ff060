"""Structured Streaming jobs over arriving article files."""
