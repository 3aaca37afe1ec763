"""Readers and writers for external data: raw tables, landing zone files and relational databases."""
