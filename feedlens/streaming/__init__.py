"""Structured Streaming jobs over a live queue of raw lines."""
