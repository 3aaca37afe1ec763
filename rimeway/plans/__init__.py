"""Predefined queries. Each takes a session and the raw table directory and returns a DataFrame.

Queries only connect the raw tables to the library's jobs and reports. A query that writes data uses
its own temporary warehouse. Where a result can be expressed in plain SQL, a `.sql` file of the same
name next to the query's code serves as its specification.
"""
