"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``, the output of the previous stage. Every stage except
the last returns the columns of the documents table and drops any others. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.llm import jobs, language_id, simhash_dedup, substring_dedup
from sensorlane.llm.tables import (
    DOCUMENT_COLUMNS,
    read_corpus_table,
    checkpoint_and_clean_shuffle,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents that clearly match no known language.

    Null texts and texts without letters are dropped. If no document is labelled, all rows are dropped. A null ``lang``
    is filled with the predicted language.
    """
    filtered_docs = language_id.filter_by_language_score(
        docs, language_id.train_language_model(docs)
    )
    return filtered_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents emptied by the removal."""
    deduplicated_docs = substring_dedup.remove_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS)
    )
    remaining_docs = deduplicated_docs.filter("size(removed) = 0 or kept_text <> ''")
    return _with_char_counts(remaining_docs.withColumn("text", F.col("kept_text")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document sampled twice appears twice with its original id."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return _with_char_counts(jobs.mix_documents(docs).texts(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the position of each of its chunks."""
    return jobs.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written as Parquet to the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs


def _with_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
