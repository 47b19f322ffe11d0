"""Predicates on sensor reading values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Battery voltage strictly below this threshold is low; ids with this prefix are flagged.
LOW_VOLTAGE = 3.0
FLAGGED_ID_PREFIX = "#"


def is_low_voltage(voltage_column: str = "voltage") -> Column:
    """Return whether the voltage is below ``LOW_VOLTAGE``. False for NaN, which Spark orders above every number."""
    return F.col(voltage_column) < LOW_VOLTAGE


def has_hash_prefix(id_column: str = "id") -> Column:
    """Return whether the untrimmed id starts with ``FLAGGED_ID_PREFIX``."""
    return F.col(id_column).startswith(FLAGGED_ID_PREFIX)


def is_finite(number: Column | str) -> Column:
    """Return whether the number is neither NaN nor infinite. Null input yields null, which a filter also drops."""
    return F.abs(number) < math.inf
