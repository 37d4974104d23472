"""Structured Streaming jobs: file-fed feeds and the stateful per-key rules."""
