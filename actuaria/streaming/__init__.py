"""Structured Streaming runners for the stream-shaped jobs."""
