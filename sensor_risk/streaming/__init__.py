"""Structured Streaming versions of the serving and dashboard jobs."""
