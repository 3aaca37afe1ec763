"""Queries that build the warehouse, load its facts and keep both up to date."""
