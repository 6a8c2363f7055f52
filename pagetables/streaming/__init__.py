"""Structured Streaming jobs over a growing folder of capture files."""
