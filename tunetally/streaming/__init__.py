"""Structured Streaming jobs that update tables incrementally, no matter how late data arrives."""
