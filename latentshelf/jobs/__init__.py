"""Rerunnable multi-step jobs that read from input paths and save their results to an output directory."""
