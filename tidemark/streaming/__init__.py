"""Structured Streaming jobs: the continuous warehouse refresh and change-feed landing."""
