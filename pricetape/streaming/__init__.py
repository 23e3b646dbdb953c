"""Structured Streaming jobs: window statistics, rolling histories, landing and latest prices."""
