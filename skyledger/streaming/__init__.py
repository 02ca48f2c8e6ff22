"""Structured Streaming jobs: the continuous load and the running reports over feed streams."""
