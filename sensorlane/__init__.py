"""Batch and streaming analytics for keyed sensor streams on Apache Spark."""

__version__ = "0.2.0"
