"""Structured Streaming jobs over a topic of raw sales messages."""
