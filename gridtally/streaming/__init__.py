"""Structured Streaming jobs: the live service and its branches."""
