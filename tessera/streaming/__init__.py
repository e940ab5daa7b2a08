"""Structured Streaming jobs over topic-shaped records and file drops."""
