"""Structured Streaming jobs over the delivery event message stream."""
