"""Structured Streaming jobs over arriving trip, metric and request files."""
