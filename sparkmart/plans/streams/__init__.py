"""Streaming jobs that process raw files as they arrive."""
