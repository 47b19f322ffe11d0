"""Mix sources to target weights using a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words. Slot numbers are converted to van der Corput points,
and the cumulative source weights map each point to a source. Slots are ranked within each source, and rank r is joined
to block r of that source's shuffled documents. Any contiguous range of the mix then approximates the overall proportions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlane.llm.batches import text_or_empty
from sensorlane.llm.ranks import (
    hash_fraction,
    range_bucket_count,
    with_exclusive_prefix_sum,
)
from sensorlane.llm.tables import (
    DOCUMENT_KEY_TYPE,
    collect_bounded,
    document_key,
    checkpoint_and_clean_shuffle,
)
from sensorlane.llm.words import WORD, word_ranges
from sensorlane.operators.skew import skew_safe_join

BLOCK_WORDS = 2048
MAX_SOURCES = 200_000

Weights = Mapping[str | None, float] | Sequence[float]

_PLAN_SCHEMA = pa.schema(
    {
        "source_no": pa.int64(),
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "quota": pa.int64(),
        "stretches": pa.int64(),
    }
)


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources.

    ``documents`` has one row per input row: ``row_no``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target``.

    ``excerpts`` is the mixed output, with its order defined by ``slot`` and ``offset``. Each row covers ``n_words``
    words of document ``row_no``, starting at ``first_word``, in the given ``epoch`` of its source. Slot numbers are
    not contiguous.
    """

    documents: DataFrame
    excerpts: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled from each document, including repeats."""
        word_counts = self.excerpts.groupBy("row_no").agg(
            F.sum("n_words").alias("taken")
        )
        return self.documents.join(word_counts, "row_no", "left").fillna({"taken": 0})

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` once per epoch in which it is sampled.

        If a source's last epoch ends mid-document, that document is truncated to the sampled words. Documents with
        no words are dropped.
        """

        @F.arrow_udf("string")
        def truncate_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
            pairs = zip(
                texts.cast(pa.binary()).to_pylist(), counts.to_pylist(), strict=True
            )
            return pa.array(
                [
                    text and text[: word_ranges(text)[1][count - 1]]
                    for text, count in pairs
                ],
                pa.string(),
            )

        doc_epochs = (
            self.taken()
            .filter("taken > 0")
            .withColumn("before", F.expr("explode(sequence(0, taken - 1, size))"))
        )
        doc_epochs = doc_epochs.select(
            _row_key(F.col("doc")),
            F.expr("least(taken - before, size) as n_words"),
            "size",
        )
        df = docs.select(_row_key(document_key()), F.struct("*").alias("row"))
        df = df.dropDuplicates(["key"]).join(doc_epochs, "key")
        truncated_text = truncate_words(
            F.when(F.col("n_words") < F.col("size"), text_or_empty("row.text")),
            "n_words",
        )
        truncated_row = F.col("row").withField(
            "text", F.coalesce(truncated_text, "row.text")
        )
        return df.select(truncated_row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float,
    max_epochs: float,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> Mix:
    """Sample ``scale`` times the word count of ``docs`` by source ``weights``, capping each source at ``max_epochs``.

    ``weights`` is either a mapping from source to weight (0 if absent) or a sequence assigned round-robin to the
    sources in code point order, nulls last. Each source meets its target to the nearest word, and the result is
    deterministic for a given input and seed.

    Null is treated as its own source, and null text has size 0. Every row counts as a document, including duplicates
    and rows with a null id. Weights are configuration, so more than ``MAX_SOURCES`` sources raise ``ValueError``.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint")
    df = docs.select(
        document_key().alias("doc"),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    df = checkpoint_and_clean_shuffle(
        df.withColumn("row_no", F.monotonically_increasing_id()), "document-sizes"
    )
    sizes = dict(
        collect_bounded(df.groupBy("source").sum("size"), MAX_SOURCES, "sources")
    )
    plan = _build_mix_plan(
        sizes,
        compute_source_targets(sizes, weights, scale, max_epochs),
        max_epochs,
        range_bucket_count(docs),
    )
    plan_df = F.broadcast(docs.sparkSession.createDataFrame(plan))

    df = df.join(plan_df, df["source"].eqNullSafe(plan_df["source"])).drop(
        plan_df["source"]
    )
    df = df.withColumn("draw", hash_fraction(F.lit(seed), "doc"))
    bucket = F.floor(F.col("draw") * F.col("stretches"))
    df = with_exclusive_prefix_sum(
        df, "before", F.col("size"), ["source_no"], bucket, ["draw", "doc"]
    )
    df = checkpoint_and_clean_shuffle(
        df.select("*", "doc.doc_id"), "shuffled-documents"
    )

    slots = _ranked_slots(plan_df, -(-plan["quota"].to_numpy() // block_words))
    excerpts = skew_safe_join(
        _split_into_blocks(df, block_words), slots, ["source_no", "block"]
    ).drop("source_no", "block")
    return Mix(
        df.select("row_no", "doc", "doc_id", "source", "size", "source_size", "target"),
        excerpts,
    )


def compute_source_targets(
    sizes: Mapping[str | None, int], weights: Weights, scale: float, max_epochs: float
) -> dict:
    """Allocate the word budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = (
        weights if isinstance(weights, Mapping) else dict(zip(sources, cycle(weights)))
    )
    active_sources = [source for source in sources if source_weights.get(source, 0) > 0]
    remaining_words = scale * sum(sizes.values())
    remaining_weight = sum(source_weights[source] for source in active_sources)
    targets = dict.fromkeys(sources, 0.0)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / source_weights[source]
    ):
        targets[source] = remaining_words * source_weights[source] / remaining_weight
        if targets[source] > max_epochs * sizes[source]:
            targets[source] = float(max_epochs * sizes[source])
            remaining_words -= targets[source]
            remaining_weight -= source_weights[source]
    return targets


def _row_key(doc: Column) -> Column:
    return (
        F.struct(doc, "source")
        .cast(f"struct<doc: {DOCUMENT_KEY_TYPE}, source: string>")
        .alias("key")
    )


def _build_mix_plan(
    sizes: Mapping, targets: Mapping, max_epochs: float, n_buckets: int
) -> pa.Table:
    """Build one row per source, with an integer word ``quota`` and a range bucket count proportional to its size."""
    total_words = max(sum(sizes.values()), 1)
    rows = [
        {
            "source_no": source_no,
            "source": source,
            "source_size": sizes[source],
            "target": target,
            "quota": min(round(target), math.floor(max_epochs * sizes[source])),
            "stretches": n_buckets * sizes[source] // total_words + 1,
        }
        for source_no, (source, target) in enumerate(targets.items())
    ]
    return pa.Table.from_pylist(rows, _PLAN_SCHEMA)


def _ranked_slots(plan_df: DataFrame, n_blocks: np.ndarray) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, its rank among that source's slots.

    The first 2^k van der Corput points cover each multiple of 2^-k exactly once. Weights are integer multiples of
    2^-k, and points beyond the total weight are unassigned, so each source gets exactly one slot per block.
    """
    cumulative_blocks = np.cumsum(n_blocks)
    n_bits = int(n_blocks.sum()).bit_length()

    @F.arrow_udf("bigint")
    def assign_source(slots: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                cumulative_blocks,
                van_der_corput(slots.to_numpy(), n_bits),
                side="right",
            )
        )

    slots = plan_df.sparkSession.range(1 << n_bits).toDF("slot")
    slots = slots.withColumn(
        "source_no", assign_source.asNondeterministic()("slot")
    ).join(plan_df, "source_no")
    bucket = F.floor(F.col("slot") / (1 << n_bits) * F.col("stretches"))
    ranked = with_exclusive_prefix_sum(
        slots, "block", F.lit(1), ["source_no"], bucket, ["slot"]
    )
    return ranked.select("slot", "source_no", "block")


def van_der_corput(indices: np.ndarray, n_bits: int) -> np.ndarray:
    """Compute the base-2 van der Corput points for ``indices`` by bit reversal, in units of 2^-n_bits."""
    points = np.zeros_like(indices)
    for bit in range(n_bits):
        points = (points << 1) | ((indices >> bit) & 1)
    return points


def _split_into_blocks(docs: DataFrame, block_words: int) -> DataFrame:
    """Concatenate each source's documents, repeating epochs up to its quota, and split them at block boundaries."""
    doc_epochs = docs.filter("size > 0 and before < quota").selectExpr(
        "*", "posexplode(sequence(before, quota - 1, source_size)) as (epoch, start)"
    )
    doc_epochs = doc_epochs.withColumn("stop", F.expr("least(start + size, quota)"))
    excerpts = doc_epochs.selectExpr(
        "*",
        f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) as block",
    )
    excerpt_start = F.greatest("start", F.col("block") * block_words)
    return excerpts.select(
        *("source_no", "block", "source", "row_no", "doc_id", "epoch"),
        (excerpt_start % block_words).alias("offset"),
        (excerpt_start - F.col("start")).alias("first_word"),
        (F.least("stop", (F.col("block") + 1) * block_words) - excerpt_start).alias(
            "n_words"
        ),
    )
