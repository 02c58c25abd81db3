"""Structured Streaming jobs over posted bodies and raw files."""
