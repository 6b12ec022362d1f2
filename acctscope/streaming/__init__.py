"""Structured Streaming jobs over the access log and the accounts table."""
