"""Distributed prefix sums over groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGE_BUCKETS_PER_PARTITION = 4


def range_bucket_count(df: DataFrame) -> int:
    """Return the number of range buckets needed for ``df`` to hash evenly across the shuffle partitions."""
    return _RANGE_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def hash_fraction(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows with the same non-null ``group_cols``.

    Rows are ordered by the numeric ``bucket`` and then by ``order_cols``. Each bucket is its own window partition,
    so the caller should spread a large group across many buckets. The totals of preceding buckets are aggregated
    separately and joined back. ``df`` is scanned twice.
    """
    bucket_keys = [*group_cols, "_stretch"]
    df = df.withColumns({"_stretch": bucket, "_value": value.cast("bigint")})
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum("_value").alias("_value"))
    bucket_offset = _exclusive_prefix_sum(
        Window.partitionBy(*group_cols).orderBy("_stretch")
    )
    df = df.join(
        bucket_totals.select(*bucket_keys, bucket_offset.alias("_base")), bucket_keys
    )
    prefix_sum = F.col("_base") + _exclusive_prefix_sum(
        Window.partitionBy(*bucket_keys).orderBy(*order_cols)
    )
    return df.withColumn(output_col, prefix_sum).drop("_stretch", "_value", "_base")


def _exclusive_prefix_sum(window: Window) -> Column:
    return F.sum("_value").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("_value")
