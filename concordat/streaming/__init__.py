"""Structured Streaming jobs that update results incrementally as inputs arrive."""
