"""Structured Streaming jobs that incrementally update lists and counts as rows arrive."""
