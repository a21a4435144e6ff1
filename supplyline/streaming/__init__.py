"""Structured Streaming forms of intake, landing and asset matching."""
