"""Tests for token counting, language identification and quality rules."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import models

from sensorlane.llm import jobs, language_id, quality, token_counts
from sensorlane.llm.token_counts import WORD_START, PrefixTrie
from sensorlane.llm.tokenizing import tokenizer_file
from sensorlane.llm.words import Words
from tests.llm import plain
from tests.llm.corpus import (
    DOCUMENTS,
    LANGUAGES,
    edge_case_documents,
    edge_case_texts,
    generate_prose,
    table,
)
from tests.support import assert_rows


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x08\x0e\x1c aé😀"), min_size=2))
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(texts)[1:])
    ids, vocabulary = words.encoded()
    actual = [
        vocabulary.take(word_ids).to_pylist()
        for word_ids in np.split(ids, words.bounds[1:-1])
    ]
    assert actual == list(map(plain.words, texts[1:]))


def all_splits(text: str, scores: dict[str, int]):
    """Yield the score and negated token count of every segmentation of ``text``."""
    if not text:
        yield 0, 0
    for end in range(1, len(text) + 1):
        if text[:end] in scores:
            prefix_stats = scores[text[:end]], 1
        elif end == 1:
            prefix_stats = min(scores.values()) - token_counts.UNKNOWN_PENALTY, len(
                text[0].encode()
            )
        else:
            continue
        yield from (
            (score + prefix_stats[0], count - prefix_stats[1])
            for score, count in all_splits(text[end:], scores)
        )


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text(f"{WORD_START}ab", min_size=1, max_size=4),
        st.integers(-4, -1),
        min_size=1,
    ),
    st.lists(st.text("abé", min_size=1, max_size=7), min_size=1),
    st.sampled_from([3, 1000]),
)
def test_trie_finds_best_segmentation_and_breaks_ties_by_fewest_tokens(
    scores, words, max_nodes
):
    trie = PrefixTrie(scores, max_nodes)
    for word in words:
        actual = trie.count(pa.array([word]))
        assert (actual["log_prob"][0], -actual["n_tokens"][0]) == max(
            all_splits(WORD_START + word, scores)
        )


def test_shared_prefix_is_scored_once():
    trie = PrefixTrie({"a": -1.0})
    trie.count(pa.array(["walk walked walking", "walked wall"]))
    assert len(trie) == 1 + len(f"{WORD_START}walk") + len("ed") + len("ing") + len("l")


@pytest.mark.parametrize("length", [63, 64, 65, 50_000])
def test_long_word_is_segmented_exactly_with_bounded_trie_size(length):
    scores = {
        WORD_START: -1.0,
        "a": -2.01,
        "b": -2.3,
        "ab": -3.007,
        "bba": -4.1,
        "abab": -5.53,
    }
    word = "".join(random.Random(length).choices("ab", k=length))
    trie = PrefixTrie(scores)
    expected_tokens = [
        token.value
        for token in models.Unigram(list(scores.items()), 0, False).tokenize(
            WORD_START + word
        )
    ]
    actual = trie.count(pa.array([word, "ab"]))
    assert actual["n_tokens"].tolist() == [len(expected_tokens), 2]
    assert actual["log_prob"][0] == pytest.approx(sum(map(scores.get, expected_tokens)))
    assert len(trie) < 70


def test_token_counts_match_unigram_tokenizer(spark):
    scores = token_counts.read_unigram_scores(tokenizer_file(jobs.COUNTING_TOKENIZER))
    assert np.exp(list(scores.values())).sum() == pytest.approx(1)
    fallbacks = [
        (token, min(scores.values()))
        for token in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    unigram = models.Unigram([*fallbacks, *scores.items()], 0, True)
    doc_words = [(doc_id, plain.words(text)) for doc_id, text in edge_case_texts()]
    expected = [
        (
            doc_id,
            len(words),
            sum(len(unigram.tokenize(WORD_START + word)) for word in words),
        )
        for doc_id, words in doc_words
    ]
    counts_df = token_counts.count_tokens(table(spark, edge_case_texts()), scores)
    assert_rows(counts_df.select("doc_id", "n_words", "n_tokens"), expected)


@pytest.fixture(scope="module")
def model(spark):
    return language_id.train_language_model(
        table(spark, edge_case_documents(), DOCUMENTS)
    )


def identify(model, *texts: str) -> list[tuple[str, float]]:
    predictions = pa.table(model.identify(pa.array(texts)))
    return list(
        zip(
            predictions["lang_pred"].to_pylist(),
            predictions["score"].to_pylist(),
            strict=True,
        )
    )


def test_identifies_language_of_unseen_texts(model):
    rng = random.Random(8)
    langs = list(LANGUAGES) * 50
    assert [
        lang
        for lang, _ in identify(
            model, *(generate_prose(rng, 4, lang).upper() for lang in langs)
        )
    ] == langs


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(spark):
    rows = [
        (1, "abcd" + " xxxx" * 9, "rare", None, None),
        (2, "abcde zabcd abcdf yabcd ññ", "similar", None, None),
    ]
    small_model = language_id.train_language_model(table(spark, rows, DOCUMENTS))
    predictions = identify(small_model, "abcd", "abcdq", "qñq", "qxq")
    assert [lang for lang, _ in predictions] == ["rare", "similar", "similar", "rare"]
    assert identify(small_model, "ющ") == [("rare", 0.0)]


def test_language_id_uses_full_text(model):
    rng = random.Random(9)
    assert identify(
        model, f"{generate_prose(rng, 5000, 'aa')} {generate_prose(rng, 9000, 'cc')}"
    ) == [("cc", 1.0)]


def test_rejects_non_alphabetic_and_unknown_language_texts(spark, model):
    docs_df = table(spark, [*edge_case_texts(), (30, "это другой язык")])
    predictions = language_id.identify_languages(docs_df, model).collect()
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        -(2**63),
        1,
        2,
        11,
    }
    assert len(predictions) == len(edge_case_texts()) + 1 and all(
        0 <= row.score <= 1 for row in predictions
    )
    retained_ids = {
        row.doc_id
        for row in language_id.filter_by_language_score(docs_df, model).collect()
    }
    assert retained_ids >= {5, 7, 8, 10, None} and retained_ids.isdisjoint(
        {1, 2, 11, 30}
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    unlabelled_model = language_id.train_language_model(
        table(spark, [(1, "some text", None, None, None)], DOCUMENTS)
    )
    assert identify(unlabelled_model, "some text", "") == [("und", 0.0)] * 2


@pytest.fixture(scope="module")
def references(spark):
    return quality.build_language_references(
        table(spark, edge_case_documents(), DOCUMENTS)
    )


def test_base_quality_metrics_on_edge_case_and_repetitive_texts(spark, references):
    rng = random.Random(10)
    fragments = ["a ", "b\n", "\n", " \n", "#$ ", "a b\r\n", "é<> "]
    docs = edge_case_texts() + [
        (50 + n, "".join(rng.choices(fragments[: 2 + n % 6], k=n))) for n in range(150)
    ]
    quality_df = quality.evaluate_quality(table(spark, docs), references)
    metrics_df = quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert_rows(
        metrics_df, [(doc_id, *plain.base_quality(text)) for doc_id, text in docs]
    )
    assert quality_df.filter("base_failed and kept").isEmpty()


def test_divergence_filter_rejects_low_quality_text_and_keeps_prose(spark, references):
    rng = random.Random(11)
    clean = [
        (lang, generate_prose(rng, size, lang))
        for lang in LANGUAGES
        for size in (20, 25, 40, 60, 200, 2000)
    ]
    text = generate_prose(rng, 300)
    keywords = " ".join(word for word in text.split() if len(word) > 4)
    low_quality = [
        text.upper(),
        text.replace(" ", "### "),
        re.sub("[aeiou]", "7", text),
        keywords,
    ]
    docs_df = table(spark, enumerate([*(text for _, text in clean), *low_quality]))
    actual = quality.evaluate_quality(docs_df, references).orderBy("doc_id").collect()
    assert [(row.nearest_lang, row.kept) for row in actual[: len(clean)]] == [
        (lang, True) for lang, _ in clean
    ]
    assert [(row.base_failed, row.kept) for row in actual[len(clean) :]] == [
        (False, False)
    ] * len(low_quality)
    lenient_rules = quality.QualityRules(character_guard=10**6, word_guard=10**6)
    assert (
        quality.evaluate_quality(docs_df, references, lenient_rules)
        .filter("not kept")
        .isEmpty()
    )


def test_jensen_shannon_divergence():
    counts = np.array([[10**9, 10**9, 0], [0, 0, 10**9], [10**9, 0, 10**9]])
    assert quality.excess_divergence(counts, np.array([0.5, 0.5, 0])) == pytest.approx(
        [0, 1, 0.5], abs=1e-6
    )
