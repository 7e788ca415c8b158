"""Readers and writers for raw text exports, input tables and saved results."""
