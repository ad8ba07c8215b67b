"""Structured Streaming jobs that keep daily sums and the weekly fact current."""
