"""Star schema storage and the jobs that load and update it."""
