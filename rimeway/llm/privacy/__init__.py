"""PII pseudonymisation using only built-in Spark functions."""
