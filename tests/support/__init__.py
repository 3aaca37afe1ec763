"""Test data and independent, brute-force reference implementations of the jobs."""
