"""Structured Streaming versions of the 15-minute slot metrics and alerts."""
