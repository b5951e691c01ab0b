"""Structured Streaming jobs. Each takes its source, sink and checkpoint as arguments."""
