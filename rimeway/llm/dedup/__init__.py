"""Near-duplicate detection and removal."""
