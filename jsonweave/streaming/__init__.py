"""Structured Streaming jobs over fetch logs that keep arriving."""
