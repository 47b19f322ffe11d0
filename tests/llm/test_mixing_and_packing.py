"""Tests for source mixing, tokenization and sequence packing."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlane.llm import jobs, mixing, packing
from sensorlane.llm.tokenizing import ID_TYPE, token_pieces, tokenizer_file
from tests.llm import plain
from tests.llm.corpus import DOCUMENTS, edge_case_documents, edge_case_texts, table
from tests.support import assert_rows, in_order, collect_sorted_rows


def test_capped_source_shortfall_is_redistributed():
    sizes = {None: 1000, "b": 1000, "a": 290, "B": 10}
    assert mixing.compute_source_targets(sizes, (3, 1, 2), 1.5, 2) == pytest.approx(
        {"B": 20, "a": 3430 / 6, "b": 3430 / 3, None: 3430 / 2}
    )
    assert mixing.compute_source_targets(
        sizes | {"a": 100}, (3, 1, 2), 1.5, 2
    ) == pytest.approx({"B": 20, "a": 200, "b": 2945 * 0.4, None: 2945 * 0.6})
    assert mixing.compute_source_targets(sizes, {"a": 1, "unknown": 5}, 1, 2) == {
        "B": 0,
        "a": 580,
        "b": 0,
        None: 0,
    }


def test_edge_case_mix_meets_source_targets_regardless_of_partitioning(spark):
    docs_df = table(spark, edge_case_documents(), DOCUMENTS)
    mix = jobs.mix_documents(docs_df)
    rows = mix.taken().collect()
    sampled_counts = Counter()
    targets = {}
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
        targets[row.source] = row.target
    assert in_order((row.doc_id, row.size) for row in rows) == in_order(
        (doc_id, len(plain.words(text))) for doc_id, text, *_ in edge_case_documents()
    )
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)

    output_counts = Counter()
    original_texts = [text for _, text, *_ in edge_case_documents() if text]
    for row in mix.texts(docs_df).collect():
        assert any(text.startswith(row.text) for text in original_texts)
        output_counts[row.source] += len(plain.words(row.text))
    assert output_counts == sampled_counts

    repartitioned_df = jobs.mix_documents(
        table(spark, reversed(edge_case_documents()), DOCUMENTS).repartition(3)
    ).taken()
    assert_rows(
        repartitioned_df.select("doc_id", "source", "taken"),
        [(row.doc_id, row.source, row.taken) for row in rows],
    )


def test_source_proportions_hold_throughout_mix(spark):
    docs_df = table(
        spark,
        [(n, "w " * (n % 23 + 1), None, "abc"[n % 3], None) for n in range(1500)],
        DOCUMENTS,
    )
    mix = mixing.mix_sources(
        docs_df, {"a": 5, "b": 3, "c": 2}, scale=1, max_epochs=2, block_words=16
    )
    blocks = defaultdict(list)
    for slot, offset, source, n_words in collect_sorted_rows(
        mix.excerpts.select("slot", "offset", "source", "n_words")
    ):
        assert offset == len(blocks[slot])
        blocks[slot] += [source] * n_words
    assert all(len(set(block)) == 1 for block in blocks.values())
    assert sum(len(block) != 16 for block in blocks.values()) <= 3
    schedule = np.array([block[0] for block in blocks.values()])
    for source, proportion in zip("abc", (0.5, 0.3, 0.2), strict=True):
        assert np.abs(np.cumsum((schedule == source) - proportion)).max() < 4


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_pieces_match_full_text_encoding(spark, name):
    rng = random.Random(12)
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        "'s",
        "'",
        "a",
        "É",
        "1",
        ".",
        " ",
        "\u0085",
        "　",
        "\x1f",
        "😀",
    ]
    docs = edge_case_texts() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], ID_TYPE
        )
        ends = sorted(range(len(ids), 0, -32))
        for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )
    assert_rows(token_pieces(table(spark, docs), tokenizer_file(name), 32, 2), expected)


LENGTHS = {
    "uniform": [random.Random(n).randint(1, 256) for n in range(3000)],
    "short": [random.Random(n).randint(1, 9) for n in range(3000)],
    "one length has a third": [
        100 if n % 3 == 0 else random.Random(n).randint(20, 200) for n in range(3000)
    ],
    "ties": [128] * 5 + [256] * 2 + [1] * 600,
    "none": [],
}


@pytest.mark.parametrize("name", LENGTHS)
def test_packing_is_contiguous_and_as_efficient_as_sequential_best_fit(spark, name):
    pieces = list(enumerate(LENGTHS[name]))
    packed_df = packing.pack_best_fit(
        table(spark, pieces, "id bigint, length bigint"), 256
    )
    rows = collect_sorted_rows(
        packed_df.select("sequence_id", "offset", "id", "length")
    )
    sequence_lengths = Counter()
    for sequence_id, offset, _, length in rows:
        assert offset == sequence_lengths[sequence_id] <= 256 - length
        sequence_lengths[sequence_id] += length
    assert sorted(row[2:] for row in rows) == pieces
    assert len(sequence_lengths) <= 1.01 * plain.best_fit_decreasing(LENGTHS[name], 256)


def test_equal_length_pieces_fill_sequences_in_best_fit_order(spark):
    packed_df = packing.pack_best_fit(
        table(spark, [(n,) for n in (51, 60, 65, 70, 80, 30, 30)], "length bigint"), 100
    )
    totals_df = packed_df.groupBy("sequence_id").sum("length").drop("sequence_id")
    assert collect_sorted_rows(totals_df) == [(51,), (60,), (80,), (95,), (100,)]


@pytest.mark.parametrize("length", [None, 0, -5, 11])
def test_packing_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_best_fit(table(spark, [(3,), (length,)], "length bigint"), 10)


def test_assembled_sequences_decode_to_original_documents(spark):
    docs = [(n, f"text number {n}" + " more" * n) for n in range(20)]
    path = tokenizer_file(jobs.PACKING_TOKENIZER)
    packed_df = packing.pack_best_fit(token_pieces(table(spark, docs), path, 32, 2), 32)
    tokenizer = Tokenizer.from_file(str(path))
    decoded = []
    for row in packing.assemble_sequences(packed_df).collect():
        pieces = np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        decoded += zip(
            row.doc_ids,
            (tokenizer.decode(ids[:-1].tolist()) for ids in pieces),
            strict=True,
        )
    assert sorted(decoded) == docs
