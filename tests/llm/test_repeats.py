"""Tests for substring and suffix-array dedup against brute force, and for the underlying sorting and winnowing."""

from __future__ import annotations

import random
from itertools import compress

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlane.llm import substring_dedup
from sensorlane.llm.deep_shallow import deep_shallow_order
from sensorlane.llm.seeds import Units, winnow
from sensorlane.llm.substring_dedup import remove_repeated_passages
from sensorlane.llm.suffix_array_dedup import remove_repeated_bytes
from tests.llm import plain
from tests.llm.corpus import (
    edge_case_texts,
    generate_overlapping_texts,
    generate_prose,
    table,
)


def assert_passages_removed(
    spark, docs: list[tuple], min_words: int, **options
) -> None:
    actual = remove_repeated_passages(
        table(spark, docs), min_words, **options
    ).collect()
    expected = dict(zip(docs, plain.repeated_words(docs, min_words), strict=True))
    assert len(actual) == len(docs)
    for row in actual:
        flags = expected[row.doc_id, row.text]
        assert row.removed == plain.flags_to_ranges(flags) and row.score == "extra"
        assert plain.words(row.kept_text) == list(
            compress(plain.words(row.text), (not flag for flag in flags))
        )
        assert any(flags) or row.kept_text == row.text


def assert_bytes_removed(spark, docs: list[tuple], min_bytes: int, **options) -> None:
    actual = remove_repeated_bytes(table(spark, docs), min_bytes, **options).collect()
    expected = dict(zip(docs, plain.repeated_bytes(docs, min_bytes), strict=True))
    assert len(actual) == len(docs)
    for row in actual:
        flags = expected[row.doc_id, row.text]
        expected_bytes = (
            None
            if row.text is None
            else bytes(compress(row.text.encode(), (not flag for flag in flags)))
        )
        assert (row.removed, row.kept_text) == (
            plain.flags_to_ranges(flags),
            expected_bytes,
        )


@pytest.mark.parametrize("docs", [edge_case_texts(), []], ids=["odd", "empty"])
def test_handles_edge_case_documents(spark, docs):
    assert_passages_removed(spark, docs, 13)
    assert_bytes_removed(spark, docs, 400)


@pytest.mark.parametrize("max_group", [1000, 3])
def test_removes_overlapping_passages_with_and_without_group_splitting(
    spark, max_group
):
    docs = generate_overlapping_texts(
        random.Random(max_group), 150, ["a", "b", "ab", "ü"], " "
    )
    assert_passages_removed(
        spark,
        [*docs, *docs[:9], (3, "x y " * 40), (4, "y x " * 9)],
        13,
        max_group=max_group,
    )


@pytest.mark.parametrize("max_group", [1000, 3])
def test_removes_overlapping_byte_strings_with_and_without_group_splitting(
    spark, max_group
):
    docs = generate_overlapping_texts(
        random.Random(max_group), 150, list("abcdefgü\x00"), ""
    )
    assert_bytes_removed(
        spark,
        [*docs, (-1, "z" * 21), (-2, "y" * 20), (-3, "vw" * 50)],
        20,
        max_group=max_group,
    )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    rng = random.Random(1)
    at_threshold, too_short, split_text = (
        rng.randbytes(size).hex()[:size] for size in (400, 399, 600)
    )
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
        split_text[:300],
        split_text[300:],
        split_text,
    ]
    actual = (
        remove_repeated_bytes(table(spark, enumerate(texts)).coalesce(1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.removed for row in actual] == [[(1, 401)]] * 2 + [[]] * 5


def test_passage_removal_preserves_surrounding_formatting(spark):
    docs = [
        (1, "a b c"),
        (2, "Title\n\nx a  b\nc y\n"),
        (3, "z\na b c\n"),
        (4, " a b c "),
    ]
    actual = remove_repeated_passages(table(spark, docs), 3).orderBy("doc_id").collect()
    assert [row.kept_text for row in actual] == ["a b c", "Title\n\nx y\n", "z", ""]


def test_skewed_seed_groups_are_split_across_tasks(spark, monkeypatch):
    rng = random.Random(2)
    original_extend = substring_dedup.extend_matches
    passage = generate_prose(rng, 15)

    def extend_with_size_limit(contexts, min_words):
        if np.unique(contexts["seed"].to_numpy(), return_counts=True)[1].max() > 40:
            raise MemoryError("a crowded group was not split")
        return original_extend(contexts, min_words)

    monkeypatch.setattr(substring_dedup, "extend_matches", extend_with_size_limit)
    docs = [
        (doc_id, f"{generate_prose(rng, 9)} {passage} {generate_prose(rng, 9)}")
        for doc_id in range(400)
    ]
    assert_passages_removed(spark, docs, 13, max_group=40)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2), st.dictionaries(st.integers(0, 39), st.integers(0, 255))
        ),
        min_size=1,
    )
)
def test_deep_shallow_sorting_orders_strings_with_long_common_prefixes(string_specs):
    buckets = np.sort([bucket for bucket, _ in string_specs])
    strings = np.full((len(string_specs), 40), 7, np.uint8)
    for string, (_, byte_overrides) in zip(strings, string_specs, strict=True):
        string[list(byte_overrides)] = list(byte_overrides.values())
    keys = [
        (bucket, string.tobytes())
        for bucket, string in zip(buckets, strings, strict=True)
    ]
    order = deep_shallow_order(strings, buckets, shallow_bytes=16)
    assert sorted(order) == list(range(len(keys))) and [
        keys[row] for row in order
    ] == sorted(keys)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=5),
    st.integers(1, 6),
)
def test_winnowing_selects_one_consistent_seed_per_window(texts, seed_length):
    data = np.array(sum(texts, []), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    seed_by_window, window_starts = {}, []
    for seed_hash, _, position, start, end in zip(
        *winnow(Units(data, None, data, bounds), 6, seed_length), strict=True
    ):
        for offset in range(start, end - 5):
            seed = seed_hash, position - offset
            assert (
                seed_by_window.setdefault(data[offset : offset + 6].tobytes(), seed)
                == seed
            )
            window_starts.append(offset)
    assert window_starts == [
        offset
        for i, text in enumerate(texts)
        for offset in range(bounds[i], bounds[i] + len(text) - 5)
    ]
