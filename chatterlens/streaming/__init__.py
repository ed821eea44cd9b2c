"""Structured Streaming applications over the record topic."""
