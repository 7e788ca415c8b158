"""Data cleaning, sampling and splitting."""
