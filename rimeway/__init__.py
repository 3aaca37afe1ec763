"""Rimeway: a Spark warehouse of the hourly air temperature at every public-transport stop."""

__version__ = "0.1.0"
