"""Structured Streaming versions of intake, collection and conversion."""
