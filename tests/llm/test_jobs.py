"""Tests for the corpus jobs and pipeline on sample, edge-case and empty tables."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import compress

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sensorlane.llm import jobs
from sensorlane.llm.__main__ import main
from sensorlane.llm.tables import DOCUMENT_COLUMNS, checkpoint_and_clean_shuffle
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENTS,
    edge_case_documents,
    table,
    with_clashing_columns,
)
from tests.support import arrow_table, assert_rows, collect_sorted_rows


def read(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    )
    pq.write_table(embeddings_schema.empty_table(), tmp_path / "embeddings.parquet")
    pq.write_table(arrow_table([], DOCUMENTS), tmp_path / "documents.parquet")
    pq.write_table(
        arrow_table([], "page_id bigint, url string, html string"),
        tmp_path / "pages.parquet",
    )
    assert job(spark, str(tmp_path)).collect() == []


def test_dedup_reports_match_reference_implementation(spark, small_tables):
    docs = read(small_tables, "documents", "doc_id", "text")
    expected_passages = []
    expected_byte_strings = []
    for (doc_id, text), flags in zip(docs, plain.repeated_words(docs, 13), strict=True):
        deduped = " ".join(compress(plain.words(text), (not flag for flag in flags)))
        expected_passages.append(
            (
                doc_id,
                len(flags),
                sum(flags),
                hashlib.sha256(deduped.encode()).hexdigest(),
            )
        )
    for (doc_id, text), flags in zip(
        docs, plain.repeated_bytes(docs, 400), strict=True
    ):
        deduped = bytes(compress(text.encode(), (not flag for flag in flags)))
        expected_byte_strings.append(
            (
                doc_id,
                len(flags),
                sum(flags),
                len(plain.flags_to_ranges(flags)),
                hashlib.sha256(deduped).hexdigest(),
            )
        )
    assert_rows(jobs.repeated_passages(spark, small_tables), expected_passages)
    assert_rows(jobs.repeated_byte_strings(spark, small_tables), expected_byte_strings)


def test_cli_output_matches_reference_sql(spark, medium_tables, tmp_path):
    main(
        [
            "repeated_passages",
            "--data",
            medium_tables,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{medium_tables}/documents.parquet").create_view("documents")
        assert_rows(
            pq.read_table(tmp_path / "result"),
            conn.sql(jobs.REPEATED_PASSAGES_SQL).to_arrow_table(),
        )


def test_fingerprints_are_reported_in_hexadecimal(spark, small_tables):
    docs = read(small_tables, "documents", "doc_id", "text")
    expected = [(doc_id, f"{plain.fingerprint(text):016x}") for doc_id, text in docs]
    assert_rows(
        jobs.simhash_near_duplicates(spark, small_tables).drop("component_id"), expected
    )


def test_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = []
    for page_id, url, page in read(medium_tables, "pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_main_text(spark, medium_tables).drop("by_template"), expected)


def test_language_id_accuracy_on_held_out_documents(spark, medium_tables):
    langs = dict(read(medium_tables, "documents", "doc_id", "lang"))
    predictions = jobs.document_languages(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == langs[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(langs) and sum(is_correct) >= 0.98 * len(is_correct)


def test_quality_predictions_agree_with_labels(spark, medium_tables):
    labels = dict(read(medium_tables, "labels", "doc_id", "quality"))
    predictions = (
        jobs.document_quality(spark, medium_tables).filter("not base_failed").collect()
    )
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in predictions if row.doc_id in labels
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.15 * confusion[0, False]
    )


def test_every_stage_handles_edge_case_documents(spark):
    docs_df = table(spark, edge_case_documents(), DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "unused")
        assert (
            result_df.dtypes == docs_df.select(*DOCUMENT_COLUMNS).dtypes
            and result_df.collect()
        )
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, "unused").filter(
        "piece = 0"
    )
    assert_rows(first_pieces_df.select("doc_id"), docs_df.select("doc_id"))


def test_each_stage_processes_previous_stage_output(spark, small_tables):
    docs_df = spark.read.parquet(f"{small_tables}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint_and_clean_shuffle(
            stage(spark, with_clashing_columns(docs_df), "unused"), name
        )
        results.append(docs_df.collect())
    lang_filtered, deduped, passage_deduped, mixed = (
        [(row.doc_id, row.text) for row in rows] for rows in results[:-1]
    )
    assert len(lang_filtered) >= 0.99 * len(read(small_tables, "documents", "doc_id"))

    adjacency = (
        plain.hamming_matrix([plain.fingerprint(text) for _, text in lang_filtered])
        <= 2
    )
    canonical_ids = set(
        plain.connected_components([doc_id for doc_id, _ in lang_filtered], adjacency)
    )
    assert (
        sorted(deduped)
        == sorted(doc for doc in lang_filtered if doc[0] in canonical_ids)
        != sorted(lang_filtered)
    )

    remaining_counts = {
        doc[0]: flags.count(False)
        for doc, flags in zip(deduped, plain.repeated_words(deduped, 13), strict=True)
    }
    assert {
        doc_id: len(plain.words(text)) for doc_id, text in passage_deduped
    } == +Counter(remaining_counts)
    assert sum(len(plain.words(text)) for _, text in mixed) == pytest.approx(
        1.5 * sum(remaining_counts.values()), abs=10
    )
    assert all(row.n_chars == len(row.text) for rows in results[2:4] for row in rows)

    assert Counter(row.doc_id for row in results[-1] if row.piece == 0) == Counter(
        doc_id for doc_id, _ in mixed
    )
    pieces_df = corpus_pipeline.run(spark, small_tables).select(
        "doc_id", "piece", "ids_crc32"
    )
    assert_rows(
        pieces_df, [(row.doc_id, row.piece, row.ids_crc32) for row in results[-1]]
    )
