"""Joins and group splitting that mitigate data skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.sources.workspace import materialize

# Maximum row count for a group to be held in a single task's memory.
MAX_GROUP_ROWS_SETTING = "spark.sensorlane.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may contain hot keys, to a ``lookup`` table with one row per key.

    Spark broadcasts the lookup table if it is below the broadcast threshold. Otherwise, adaptive query execution
    splits the skewed partition, unless the join shares its partitioning with an upstream or downstream
    aggregation. Adding the key hash as an extra join key gives the join its own partitioning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    return (
        df.select("*", key_hash)
        .join(lookup.select("*", key_hash), ["_key_hash", *join_keys], how)
        .drop("_key_hash")
    )


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` by exact row count into groups that fit in memory and oversized groups (None if there are none)."""
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    hot_keys = df.groupBy(*keys).count().filter(F.col("count") > max_rows).select(*keys)
    if hot_keys.isEmpty():
        return df, None
    hot_keys = materialize(hot_keys, "large-groups")
    return skew_safe_join(df, hot_keys, keys, "left_anti"), skew_safe_join(
        df, hot_keys, keys, "left_semi"
    )
