"""Exact vector search."""
