"""Geospatial queries over stops and stations."""
