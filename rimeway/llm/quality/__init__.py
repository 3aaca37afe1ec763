"""Document quality classification."""
