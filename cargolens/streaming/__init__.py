"""Structured Streaming jobs over the order feed as it arrives."""
