"""Continuous imports and monitors built on Structured Streaming."""
