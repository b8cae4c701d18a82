"""Structured Streaming jobs that load, score and monitor records as they arrive."""
