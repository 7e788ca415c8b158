"""Table joins through the id maps."""
