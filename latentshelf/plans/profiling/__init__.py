"""Data profiling before modelling."""
