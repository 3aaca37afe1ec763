"""Queries that train models and score held-out data."""
