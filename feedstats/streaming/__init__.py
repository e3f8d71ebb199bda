"""Structured Streaming jobs and a replay source backed by the retained tables."""
