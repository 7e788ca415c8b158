"""Ingestion of raw exports and incremental loads into typed tables."""
