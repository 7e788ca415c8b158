"""Genres, catalogue features, and vectors for cold-start books."""
