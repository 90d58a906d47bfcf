"""Structured Streaming jobs over landing files and the live transaction feed."""
