"""Structured Streaming jobs that incrementally update stored results from a transfer feed."""
