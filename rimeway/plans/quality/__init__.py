"""Data quality checks on the inputs, and the impact of bad data on the warehouse."""
