"""Structured Streaming jobs over the workout event feed."""
