"""Typed scans of the account tables, request validation, bulk-export import and sinks."""
