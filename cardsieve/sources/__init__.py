"""Readers and writers for exports (zip, JSON Lines, CSV) and for saved tables."""
