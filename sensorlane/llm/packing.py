"""Best-fit bin packing of pieces into sequences, in bulk-synchronous iterations.

Each iteration range-sorts the pending pieces together with the gaps (remaining capacity) of open sequences, by
descending size. A sequential sweep would push each gap onto a stack and pop the smallest gap that fits for each piece.
The stack height is a prefix sum, so the sweep can be distributed: each gap is matched to the next piece at the same
height. Pieces competing for the same gap therefore get successive gaps by rank. The gaps are then updated for the next
iteration.

Only the piece and gap counts per size are collected to the driver. They determine how many sequences an iteration opens.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlane.llm.batches import sizes_to_offsets
from sensorlane.llm.ranks import (
    hash_fraction,
    range_bucket_count,
    with_exclusive_prefix_sum,
)
from sensorlane.llm.tables import collect_bounded, checkpoint_and_clean_shuffle

# Split gaps at least this many times the longest pending piece; otherwise short pieces would need many iterations.
_MIN_PARTS = 4


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign every row a ``sequence_id`` and an ``offset`` so that each sequence is filled contiguously from 0.

    No sequence exceeds ``capacity``. Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``.
    Other columns of any type are passed through, and duplicate rows are packed separately. Existing ``sequence_id``
    and ``offset`` columns are overwritten. Ties between pieces of equal length are broken arbitrarily.
    """
    df = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    df = checkpoint_and_clean_shuffle(
        df.withColumn("item", F.monotonically_increasing_id()), "pieces"
    )

    # No two pieces over half the capacity fit together, so each opens a sequence. These get even ids, later ones odd.
    opens_sequence = F.col("length") * 2 > capacity
    state = df.selectExpr("item", "cast(row.length as bigint) as length").withColumns(
        {
            "sequence_id": F.when(opens_sequence, F.col("item") * 2),
            "offset": F.lit(0).cast("bigint"),
            "gap": F.when(opens_sequence, capacity - F.col("length")),
        }
    )
    states, n_opened = [state], 0
    pending_counts, gap_counts = _size_histograms(state, capacity)
    while pending_counts.any():
        n_new = _min_new_sequences(pending_counts, gap_counts, capacity)
        new_sequences = pieces.sparkSession.range(n_opened, n_opened + n_new)
        new_sequences = new_sequences.selectExpr(
            "id * 2 + 1 as sequence_id", f"{capacity}L as gap"
        )
        n_opened += n_new
        gap_counts[capacity] += n_new
        events = _sorted_events(
            state.unionByName(new_sequences, allowMissingColumns=True),
            pending_counts,
            gap_counts,
        )
        states.append(
            state := checkpoint_and_clean_shuffle(
                _update_gaps(_match_pieces_to_gaps(events), capacity), "packing"
            )
        )
        pending_counts, gap_counts = _size_histograms(state, capacity)

    assignments = reduce(DataFrame.unionByName, states).filter(
        "item is not null and sequence_id is not null"
    )
    return df.join(assignments, "item").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated token ``ids`` and each piece's document id and offset."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, X'', (whole, ids) -> concat(whole, ids)) as ids",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )


def _size_histograms(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the pending pieces and open gaps of each size from 0 to ``capacity``."""
    active_df = state.filter("sequence_id is null or gap is not null")
    sizes = active_df.selectExpr(
        "gap is not null as is_gap", "greatest(coalesce(gap, length), -1) as size"
    )
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in collect_bounded(
        sizes.groupBy("is_gap", "size").count(), counts.size + 2, "sizes"
    ):
        if size < (0 if is_gap else 1):
            raise ValueError(f"Every piece needs a length between 1 and {capacity}")
        counts[int(is_gap), size] = count
    return counts[0], counts[1]


def _min_new_sequences(
    pending_counts: np.ndarray, gap_counts: np.ndarray, capacity: int
) -> int:
    """Return a lower bound on the new sequences needed for the longer pending pieces, by total length and by count."""
    sizes = np.arange(capacity + 1)
    max_length = int(np.flatnonzero(pending_counts)[-1])
    lower_bound = 0
    for min_length in range(max_length // 2 + 1, max_length + 1):
        excess_length = (pending_counts - gap_counts)[min_length:] @ sizes[min_length:]
        excess_count = pending_counts[min_length:].sum() - gap_counts @ (
            sizes // min_length
        )
        lower_bound = max(
            lower_bound,
            -(-excess_length // capacity),
            -(-excess_count // (capacity // min_length)),
        )
    return int(lower_bound)


def _sorted_events(
    state: DataFrame, pending_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Build events for gaps (``step`` 1) and pending pieces (``step`` -1), with the stack ``height`` before each."""
    min_length, max_length = np.flatnonzero(pending_counts)[[0, -1]].tolist()
    n_parts_sql = f"if(gap >= {_MIN_PARTS * max_length}, gap div {max_length}, 1)"
    gap_events = state.filter(F.col("gap") >= min_length).selectExpr(
        "*", f"explode(sequence(0, {n_parts_sql} - 1)) as part"
    )
    gap_events = gap_events.selectExpr(
        f"(gap + part) div {n_parts_sql} as size",
        "1 as step",
        "sequence_id as id",
        "part",
        "gap",
    )
    events = gap_events.union(
        state.filter("sequence_id is null").selectExpr(
            "length", "-1", "item", "0", "null"
        )
    )

    # A run is all gaps, or all pieces, of one size. Exact counts give each run's range in the sort order.
    gap_event_counts = np.zeros_like(gap_counts)
    for gap in np.flatnonzero(gap_counts[min_length:]) + min_length:
        n_parts = gap // max_length if gap >= _MIN_PARTS * max_length else 1
        np.add.at(
            gap_event_counts, (gap + np.arange(n_parts)) // n_parts, gap_counts[gap]
        )
    run_offsets = _bigint_array(
        sizes_to_offsets(
            np.column_stack((gap_event_counts, pending_counts))[::-1].ravel()
        )
    )
    run = F.expr(
        f"cast(2 * ({len(gap_counts) - 1} - size) + if(step = 1, 0, 1) as int)"
    )
    events = events.withColumns({"run": run, "draw": hash_fraction("id", "part")})
    start = run_offsets[F.col("run")]
    end = run_offsets[F.col("run") + 1]
    bucket = F.floor(
        (start + F.col("draw") * (end - start))
        * (range_bucket_count(state) / (gap_event_counts + pending_counts).sum())
    )
    return with_exclusive_prefix_sum(
        events, "height", F.col("step"), [], bucket, ["run", "draw", "id", "part"]
    )


def _bigint_array(values: np.ndarray) -> Column:
    return F.split(F.lit(",".join(map(str, values.tolist()))), ",").cast(
        "array<bigint>"
    )


def _match_pieces_to_gaps(events: DataFrame) -> DataFrame:
    """Return every candidate gap with its matched piece, if any, plus the unmatched pieces.

    Within a stack level, gaps and pieces alternate, and there is at most one of each per size.
    """
    events = events.withColumn("level", F.expr("height + greatest(step, 0)"))
    level_window = Window.partitionBy("level").orderBy("run")
    is_gap = F.col("step") == 1
    matched = events.withColumns(
        {
            "item": F.when(is_gap, F.lead("id").over(level_window)).otherwise(
                F.col("id")
            ),
            "length": F.when(is_gap, F.lead("size", 1, 0).over(level_window)).otherwise(
                F.col("size")
            ),
            "is_first": F.lag("id").over(level_window).isNull(),
        }
    )
    return matched.filter(is_gap | F.col("is_first"))


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Return the next state: newly assigned pieces, pending pieces, and the remaining gap on one row per sequence."""
    sequence_window = Window.partitionBy("step", "id").orderBy("part")
    running_length = F.sum("length").over(
        sequence_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_length = F.sum("length").over(
        sequence_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return matched.select(
        "item",
        "length",
        F.when(F.col("step") == 1, F.col("id")).alias("sequence_id"),
        (capacity - F.col("gap") + running_length - F.col("length")).alias("offset"),
        F.when(F.col("part") == 0, F.col("gap") - total_length).alias("gap"),
    ).filter("item is not null or gap is not null")
