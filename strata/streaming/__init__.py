"""Structured Streaming jobs over the snapshot and feed tables."""
