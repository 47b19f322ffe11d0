"""Word-based language identification with backoff to character n-grams.

A word in any language's vocabulary is scored by its log frequency in each language. Out-of-vocabulary words back off
to their longest n-grams known in any language, then to shorter ones (Jauhiainen, Lindén and Jauhiainen, "HeLI,
a Word-Based Backoff Method for Language Identification", 2016). Words are lowercased runs of letters.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.llm.batches import (
    BoundedCache,
    concat_ranges,
    sizes_to_offsets,
    bounds_to_segment_ids,
    segment_sums,
    with_text_metrics,
)
from sensorlane.llm.tables import checkpoint_and_clean_shuffle
from sensorlane.llm.words import Words, count_terms, normalize_words
from sensorlane.operators.skew import skew_safe_join

UNDETERMINED = "und"
LONGEST_GRAM = 4
MIN_SHARE = 5e-6
MAX_MODEL_ROWS = 5_000_000
MIN_SCORE = 0.5

_LETTERS = r"\p{L}[\p{L}\p{M}]*"
_WHOLE_WORD_ORDER = 0


class LanguageModel:
    """Per-language gains for words and n-grams: each one's log frequency relative to that of an unseen feature."""

    def __init__(self, features: pa.Table):
        self._features = features.sort_by(
            [("n", "ascending"), ("feature", "ascending"), ("lang", "ascending")]
        )
        self.languages = sorted(features["lang"].unique().to_pylist())
        self._memo = BoundedCache()

    def identify(self, texts: pa.Array) -> dict:
        """Return the predicted language (``lang_pred``) and its ``score`` for each text."""
        words = Words.of(texts)
        word_ids, vocabulary = words.encoded()
        normalized = normalize_words(vocabulary).dictionary_encode()
        token_stats = self._memo.values(normalized.dictionary, self._weigh).take(
            normalized.indices
        )
        token_stats = (
            token_stats.flatten().to_numpy().reshape(-1, len(self.languages) + 2)
        )
        n_words, n_scored, *gains = (
            segment_sums(column[word_ids], words.bounds)
            for column in token_stats.T.copy()
        )
        if not gains:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        gains = np.column_stack(gains)
        posterior = 1 / np.exp(gains - gains.max(axis=1, keepdims=True)).sum(axis=1)
        best_indices = np.where(n_words > 0, gains.argmax(axis=1), len(self.languages))
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return {
            "lang_pred": predictions,
            "score": posterior * n_scored / np.maximum(n_words, 1),
        }

    @cached_property
    def _tables(self) -> dict[int, _FeatureTable]:
        """Feature tables in backoff order: whole words first, then n-grams from longest to shortest."""
        ngram_orders = sorted(
            self._features["n"].unique().to_pylist(),
            key=lambda n: (n != _WHOLE_WORD_ORDER, -n),
        )
        feature_orders = self._features["n"].to_numpy()
        return {
            n: _FeatureTable(self._features.filter(feature_orders == n), self.languages)
            for n in ngram_orders
        }

    def _weigh(self, tokens: list[str]) -> pa.Array:
        """Return the word count, scored word count and per-language gains for each whitespace-delimited token."""
        words_per_token = list(map(regex.compile(_LETTERS).findall, tokens))
        words = list(chain.from_iterable(words_per_token))
        word_stats = np.zeros((len(words), len(self.languages) + 2), np.float32)
        word_stats[:, 0] = 1
        unscored = np.arange(len(words))
        for n, table in self._tables.items():
            gains, is_scored = table.mean_gains(
                [_extract_features(words[i], n) for i in unscored.tolist()]
            )
            word_stats[unscored, 1], word_stats[unscored, 2:] = is_scored, gains
            unscored = unscored[~is_scored]
        sums = segment_sums(
            word_stats, sizes_to_offsets(list(map(len, words_per_token)))
        ).astype(np.float32)
        return pa.FixedSizeListArray.from_arrays(sums.ravel(), sums.shape[1])


class _FeatureTable:
    """A sparse feature-by-language matrix of gains. Input rows must be sorted by feature."""

    def __init__(self, rows: pa.Table, languages: list[str]):
        encoded = rows["feature"].combine_chunks().dictionary_encode()
        self._row_of = {
            feature: row for row, feature in enumerate(encoded.dictionary.to_pylist())
        }
        self._sizes = np.bincount(encoded.indices.to_numpy())
        self._starts = sizes_to_offsets(self._sizes)
        self._columns = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
        self._gains = rows["gain"].to_numpy()
        self._width = len(languages)

    def mean_gains(
        self, feature_lists: list[list[str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature list's mean gain per language, and whether the list contains a known feature."""
        sizes = np.fromiter(map(len, feature_lists), np.int64, len(feature_lists))
        rows = np.fromiter(
            map(self._row_of.get, chain.from_iterable(feature_lists), repeat(-1)),
            np.int64,
        )
        segment_ids = bounds_to_segment_ids(sizes_to_offsets(sizes))[rows >= 0]
        rows = rows[rows >= 0]
        entries = concat_ranges(self._starts[rows], self._sizes[rows])
        flat_indices = (
            np.repeat(segment_ids, self._sizes[rows]) * self._width
            + self._columns[entries]
        )
        sums = np.bincount(
            flat_indices, self._gains[entries], len(sizes) * self._width
        ).reshape(-1, self._width)
        return (
            sums / np.maximum(sizes, 1)[:, None],
            np.bincount(segment_ids, minlength=len(sizes)) > 0,
        )


def _extract_features(word: str, n: int) -> list[str]:
    """Return the whole word or its character n-grams. For ``n > 1``, the word is padded with a space on each side."""
    if n == _WHOLE_WORD_ORDER:
        return [word]
    padded = f" {word} " if n > 1 else word
    return [padded[start : start + n] for start in range(len(padded) - n + 1)]


def train_language_model(
    docs: DataFrame, max_ngram_length: int = LONGEST_GRAM, min_share: float = MIN_SHARE
) -> LanguageModel:
    """Train on the word and n-gram counts of every ``text`` with a non-null ``lang``. Rows are not deduplicated.

    Features that make up less than ``min_share`` of a language's words, or of its n-grams of one length, are treated as
    unseen in that language. This caps the model at ``1 / min_share`` features of each kind per language, regardless of
    corpus size. Raises ``ValueError`` if the model still exceeds ``MAX_MODEL_ROWS``.
    """

    def normalize_terms(counts: pa.RecordBatch) -> pa.Table:
        return pa.table(
            {
                "lang": counts["lang"],
                "term": normalize_words(counts["word"]),
                "n": counts["n"],
            }
        )

    tokens = count_terms(
        docs.filter(F.isnotnull("lang")), normalize_terms
    ).withColumnRenamed("n", "uses")
    words = tokens.withColumn(
        "word", F.explode(F.regexp_extract_all("term", F.lit(_LETTERS), 0))
    )
    words_with_order = words.withColumn(
        "n", F.explode(F.sequence(F.lit(_WHOLE_WORD_ORDER), F.lit(max_ngram_length)))
    )
    padded = words_with_order.withColumn(
        "word", F.expr("if(n > 1, concat(' ', word, ' '), word)")
    )
    ngrams = F.array("word")
    for n in range(1, max_ngram_length + 1):
        ngrams = F.when(
            F.col("n") == n, F.regexp_extract_all("word", F.lit(f"(?=(.{{{n}}}))."), 1)
        ).otherwise(ngrams)
    counts = padded.withColumn("feature", F.explode(ngrams)).groupBy(
        "lang", "n", "feature"
    )
    counts = checkpoint_and_clean_shuffle(
        counts.agg(F.sum("uses").alias("uses")), "language-features"
    )

    totals = checkpoint_and_clean_shuffle(
        counts.groupBy("lang", "n").agg(F.sum("uses").alias("total")), "language-totals"
    )
    frequent_features = skew_safe_join(counts, totals, ["lang", "n"]).filter(
        F.col("uses") >= F.col("total") * min_share
    )
    gain = F.log(F.col("uses") / F.col("total") / min_share) + 1
    features = checkpoint_and_clean_shuffle(
        frequent_features.select("n", "feature", "lang", gain.alias("gain")),
        "language-model",
    )
    if features.count() > MAX_MODEL_ROWS:
        raise ValueError(
            f"The language model has more than {MAX_MODEL_ROWS} rows; raise min_share"
        )
    return LanguageModel(features.toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or overwrite the ``lang_pred`` and ``score`` columns, based only on each row's full ``text``.

    The score is the language's posterior probability multiplied by the fraction of words that the model can score.
    Ties are broken alphabetically by language. Text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model has no languages.
    """
    return with_text_metrics(docs, model.identify, "lang_pred string, score double")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Run ``identify_languages`` and keep rows that match a model language with a score of at least ``min_score``."""
    return identify_languages(docs, model).filter(
        (F.col("score") >= min_score) & (F.col("score") > 0)
    )
