"""Batch jobs that compose operators and commit their results so that interruptions are safe."""
