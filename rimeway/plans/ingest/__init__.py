"""Queries over unparsed downloads: JSON responses and zipped transit feeds."""
