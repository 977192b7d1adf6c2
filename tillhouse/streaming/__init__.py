"""Structured Streaming jobs that process new files, stop, and later resume from a checkpoint."""
