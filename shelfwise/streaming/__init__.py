"""Structured Streaming jobs that keep facts and marts current."""
