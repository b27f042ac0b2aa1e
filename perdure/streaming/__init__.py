"""Structured Streaming jobs that incrementally maintain tables as updates, signals and reports arrive."""
