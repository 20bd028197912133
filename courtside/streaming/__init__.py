"""Structured Streaming jobs over landed responses, with state kept in tables."""
