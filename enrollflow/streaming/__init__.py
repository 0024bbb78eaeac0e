"""Structured Streaming jobs over arriving fact rows and raw log lines."""
