"""Reports and audits. Each takes DataFrames or a `Star` and returns a DataFrame."""
