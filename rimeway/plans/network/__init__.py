"""Graph analysis of the transit network."""
