"""User-defined record processing: branching, filtering, mapping, joining, rekeying and a terminal action."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sensorlane.operators.codec import READING_FIELDS
from sensorlane.operators.skew import skew_safe_join
from sensorlane.schemas import LOG_POSITION

Action = Callable[[DataFrame], object]


def assign_first_matching_branch(
    df: DataFrame, branches: Mapping[str, Column]
) -> DataFrame:
    """Add ``branch``, the name of the first matching condition, and drop unmatched rows."""
    branch = F.coalesce(
        *(F.when(condition, name) for name, condition in branches.items())
    )
    return df.withColumn("branch", branch).filter("branch is not null")


@dataclass(frozen=True)
class RecordRules:
    """Four rules, in the order they are applied. Each takes columns and returns a column.

    Rules that use only built-in functions run in the JVM; ``python_rule`` wraps any Python function as a rule.

    Attributes:
        keep: Filter predicate on the key and the reading (a struct of id, temperature and voltage).
        map_value: Maps the reading to a new value.
        join: Combines the mapped value with the lookup table's value for the same key.
        select_key: Derives the new key from the current key and the joined value.
    """

    keep: Callable[[Column, Column], Column]
    map_value: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    select_key: Callable[[Column, Column], Column]


def python_rule(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap ``func`` as a rule, using an Arrow-optimized UDF that receives plain Python values."""
    return F.udf(func, return_type, useArrow=True)


def for_each(func: Callable[[Row], object]) -> Action:
    """Return an action that calls ``func`` on the executors for every record, with at-least-once semantics."""
    return lambda records: records.foreach(func)


def apply_rules(
    readings: DataFrame, lookup: DataFrame, rules: RecordRules, action: Action
) -> None:
    """Apply ``rules`` to the readings and pass the resulting records to ``action``.

    ``lookup`` has one row per ``msg_key`` with its value in ``site``; unmatched readings are dropped. Output
    records contain the reading's log position, ``key`` and ``value``.
    """
    key = F.col("msg_key")
    reading = F.struct(*READING_FIELDS)
    filtered = readings.filter(rules.keep(key, reading))
    mapped = filtered.select(
        *LOG_POSITION, key, rules.map_value(reading).alias("value")
    )
    joined = skew_safe_join(mapped, lookup.select("msg_key", "site"), "msg_key")
    records = joined.withColumn("value", rules.join(F.col("value"), F.col("site")))
    action(
        records.select(
            *LOG_POSITION, rules.select_key(key, F.col("value")).alias("key"), "value"
        )
    )
