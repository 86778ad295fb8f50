"""Structured Streaming versions of the load and rebuild jobs."""
