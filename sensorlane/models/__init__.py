"""Models trained on historical data from the sensor fleet."""

from datetime import UTC, datetime

# Default cutoff for predictive jobs, which train on rows before the cutoff and predict the following day.
DEFAULT_CUTOFF = datetime(2025, 3, 9, tzinfo=UTC)
