"""Structured Streaming jobs, each with a function that runs it over a stored log."""
