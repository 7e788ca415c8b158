"""Predictions and recommendations from the stored model."""
