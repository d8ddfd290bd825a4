"""Structured Streaming jobs over the ratings lines."""
