"""Evaluation of the stored model and its baselines."""
