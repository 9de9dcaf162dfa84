"""Structured Streaming jobs over the web access log."""
