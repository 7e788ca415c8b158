"""End-to-end experiments, from data splits to metrics."""
