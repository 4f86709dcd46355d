"""Structured Streaming versions of the attribution and the fact load."""
