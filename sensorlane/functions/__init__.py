"""Column expressions for JSON payloads, thresholds, UTC time arithmetic and log formatting."""
