"""Structured Streaming jobs over delivered trip records arriving as files."""
