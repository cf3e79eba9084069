"""Structured Streaming queries over the sales topic."""
