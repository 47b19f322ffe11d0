"""Skew-tolerant window functions over ordered groups.

``Window.partitionBy(key)`` sends a whole group to one task. That does not scale for a hot key such as a
factory-default sensor id, or for a log with a dozen partitions, where every group is large. ``OrderedGroups``
splits large groups into *slices* (contiguous ranges of the sort order), evaluates the window per slice, and
corrects the results at slice boundaries using a few rows per slice. Results are exact for any choice of
boundaries. If no group is large, the plan is a plain window.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

SLICE = "_slice"

# The target slice size is a quarter of an average shuffle partition, with this setting as the minimum.
MIN_SLICE_ROWS_SETTING = "spark.sensorlane.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
SLICES_PER_PARTITION = 4

# These limit the number of slice boundaries and of samples collected to the driver, regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

# Target rows per task for compute-heavy stages, independent of the number of shuffle partitions.
TASK_ROWS_SETTING = "spark.sensorlane.taskRows"
DEFAULT_TASK_ROWS = 250_000


def _compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count, rounded up to a multiple of the cluster's cores, or 0 if one task is enough."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    cores = spark.sparkContext.defaultParallelism
    return (
        math.ceil(n_rows / rows_per_task / cores) * cores
        if n_rows > rows_per_task
        else 0
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and ordered by non-null timestamps, integers or finite doubles.

    A *position* is the hash of a row's keys followed by its ``order`` values. ``cuts`` holds the slice boundaries:
    the sorted positions at which a new slice starts. Operators keep the ``SLICE`` column in their output so that
    downstream operators can reuse the partitioning; callers select the columns they need at the end.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple, ...] = ()
    n_tasks: int = 0

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        small_tasks: bool = False,
    ) -> OrderedGroups:
        """Choose slice boundaries for large groups by sampling ``df``, as Spark's range partitioning does.

        Boundaries only affect load balancing, so they can be sampled from any DataFrame with similar keys and order,
        such as raw messages instead of decoded ones. With ``small_tasks``, larger inputs increase the number of
        slices and ``in_order`` tasks rather than their size.
        """
        conf = df.sparkSession.conf
        n_rows = df.count()
        unsliced = cls(
            tuple(keys),
            tuple(order),
            n_tasks=_compute_task_count(df.sparkSession, n_rows) if small_tasks else 0,
        )
        n_partitions = max(
            unsliced.n_tasks, int(conf.get("spark.sql.shuffle.partitions"))
        )
        n_slices = min(SLICES_PER_PARTITION * n_partitions, MAX_SLICES)
        min_slice_rows = int(
            conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        rows_per_slice = max(min_slice_rows, n_rows // n_slices, 1)
        if n_rows < 2 * rows_per_slice:
            return unsliced
        step = min(SAMPLES_PER_SLICE, rows_per_slice)
        samples = (
            df.sample(step / rows_per_slice, seed=0)
            .select(unsliced._position(df).alias("p"))
            .select("p.*")
        )
        boundaries = []
        for _, group in groupby(
            sorted(map(tuple, samples.collect())), key=lambda position: position[0]
        ):
            positions = list(group)
            boundaries += positions[step : len(positions) - step + 1 : step]
        return replace(unsliced, cuts=tuple(dict.fromkeys(boundaries)))

    @property
    def is_cut(self) -> bool:
        return bool(self.cuts)

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice in the result of ``sliced``."""
        return [*self.keys, SLICE] if self.is_cut else list(self.keys)

    def in_cut_group(self) -> Column:
        """Return a predicate for rows whose group has more than one slice."""
        return F.xxhash64(*self.keys).isin(
            sorted({position[0] for position in self.cuts})
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or before each row, if there are any boundaries.

        Uses a binary search with one projection per level, which stays in generated code for any number of boundaries.
        """
        if not self.is_cut or SLICE in df.columns:
            return df
        df = df.withColumns({"_position": self._position(df), SLICE: F.lit(0)})
        position_type = df.schema["_position"].dataType
        for level in reversed(range(len(self.cuts).bit_length())):
            pivots = [
                dict(zip(position_type.names, bound))
                for bound in self.cuts[2**level - 1 :: 2 ** (level + 1)]
            ]
            pivot = F.get(
                F.from_json(
                    F.lit(json.dumps(pivots)), f"array<{position_type.simpleString()}>"
                ),
                SLICE,
            )
            df = df.withColumn(
                SLICE,
                F.col(SLICE) * 2 + F.when(pivot <= F.col("_position"), 1).otherwise(0),
            )
        return df.drop("_position")

    def in_order(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Repartition by ``partition_cols`` and sort each partition by those columns, then by ``order``."""
        partitioned = (
            df.repartition(self.n_tasks, *partition_cols)
            if self.n_tasks
            else df.repartition(*partition_cols)
        )
        return partitioned.sortWithinPartitions(*partition_cols, *self.order)

    def neighbours(self, df: DataFrame, **shifts: tuple[str, int]) -> DataFrame:
        """Add lag and lead columns: ``previous=("voltage", -1)`` adds the preceding row's voltage as ``previous``.

        Each slice is padded with the rows just outside its boundaries. The sort key must be unique within a group.
        """
        df = self.sliced(df)
        columns = {
            name: F.lead(source, offset).over(self._window())
            for name, (source, offset) in shifts.items()
        }
        if not self.is_cut:
            return df.withColumns(columns)
        offsets = [offset for _, offset in shifts.values()]
        padded = df.withColumn("_borrowed", F.lit(False))
        for overlap, direction in ((-min(offsets), F.desc), (max(offsets), F.asc)):
            if overlap > 0:
                padded = padded.unionByName(
                    self._lent(df, overlap, direction).withColumn(
                        "_borrowed", F.lit(True)
                    )
                )
        return padded.withColumns(columns).filter("not _borrowed").drop("_borrowed")

    def running(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima up to and including each row."""
        sums, maxima = sums or {}, maxima or {}
        df = self.sliced(df)
        partials = self.running_in_slices(df, sums, maxima)
        if not self.is_cut:
            return partials

        totals = {name: F.greatest(name, f"_before_{name}") for name in maxima}
        for name in sums:
            totals[name] = F.coalesce(
                F.col(f"_before_{name}") + F.col(name), f"_before_{name}", name
            )
        # Safe to broadcast: the prefix aggregates have one row per slice, bounded by MAX_SLICES.
        joined = partials.join(
            F.broadcast(self.before_slices(df, sums, maxima)), self.slice_keys, "left"
        )
        return joined.withColumns(totals).select(*partials.columns)

    def running_in_slices(
        self,
        df: DataFrame,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add running sums and maxima to a sliced DataFrame, partitioned by slice and the ``within`` columns."""
        inputs = {**sums, **maxima}
        agg_funcs = {name: F.sum if name in sums else F.max for name in inputs}
        running_window = self._window(within).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                name: agg_funcs[name](inputs[name]).over(running_window)
                for name in inputs
            }
        )

    def before_slices(
        self,
        df: DataFrame,
        sums: Mapping[str, Column],
        maxima: Mapping[str, Column],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Aggregate all preceding slices as ``_before_<name>``, per slice of a split group and ``within`` value."""
        inputs = {**sums, **maxima}
        group_cols = [*self.slice_keys, *within]
        agg_funcs = {name: F.sum if name in sums else F.max for name in inputs}
        preceding = Window.partitionBy(*self.keys, *within).orderBy(SLICE)
        preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)
        return (
            df.filter(self.in_cut_group())
            .groupBy(*group_cols)
            .agg(*(agg_funcs[name](inputs[name]).alias(name) for name in inputs))
            .select(
                *group_cols,
                *(
                    agg_funcs[name](name).over(preceding).alias(f"_before_{name}")
                    for name in inputs
                ),
            )
        )

    def _position(self, df: DataFrame) -> Column:
        dtypes = dict(df.dtypes)
        values = [
            F.unix_micros(name) if dtypes[name] == "timestamp" else F.col(name)
            for name in self.order
        ]
        return F.struct(
            *(
                value.alias(f"p{i}")
                for i, value in enumerate([F.xxhash64(*self.keys), *values])
            )
        )

    def _window(self, within: Sequence[str] = ()) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys, *within).orderBy(*self.order)

    def _lent(self, df: DataFrame, overlap: int, direction) -> DataFrame:
        """Replicate the ``overlap`` rows at one end of each slice to every other slice within ``overlap`` rows."""
        sort_cols = [direction(name) for name in self.order]
        rank = F.row_number().over(
            Window.partitionBy(*self.slice_keys).orderBy(*sort_cols)
        )
        edges = (
            df.filter(self.in_cut_group())
            .withColumn("_depth", rank)
            .filter(f"_depth <= {overlap}")
            .drop("_depth")
        )
        overlap_window = (
            Window.partitionBy(*self.keys).orderBy(*sort_cols).rowsBetween(-overlap, -1)
        )
        return (
            edges.withColumn("_borrowers", F.collect_set(SLICE).over(overlap_window))
            .withColumn(SLICE, F.explode(F.array_remove("_borrowers", F.col(SLICE))))
            .drop("_borrowers")
        )
