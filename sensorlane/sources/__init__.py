"""Data sources and sinks: input tables, stream folders, broker topics and stored tables."""
