"""Structured Streaming jobs that process uploads and requests as they arrive."""
