"""Quality filters based on repetition counts and divergence from per-language reference distributions.

Each language has two reference histograms: one over character classes and one over its common words. Low-quality text
such as all caps, symbol spam or keyword lists has a high Jensen-Shannon distance from every language on one of the two.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlane.llm.batches import (
    coverage_mask,
    doubling_steps,
    sizes_to_offsets,
    bounds_to_segment_ids,
    factorize_pairs,
    segment_sums,
    with_text_metrics,
)
from sensorlane.llm.tables import collect_bounded, checkpoint_and_clean_shuffle
from sensorlane.llm.words import Words, count_terms, to_flat_bytes, normalize_words

MAX_LANGUAGES = 1000
MIN_WORD_SHARE = 0.002

# Characters typical of markup and spam, counted separately from punctuation.
SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "other",
    "letter",
    "capital",
    "digit",
    "punctuation",
    "symbol",
    "word_end",
)

# Maps a Unicode general category, or its one-letter prefix, to a character class.
_CLASS_OF_CATEGORY = {
    "Lu": "capital",
    "Lt": "capital",
    "L": "letter",
    "M": "letter",
    "N": "digit",
    "P": "punctuation",
}
# Prefix that distinguishes class names from words, which never contain a space.
_CLASS_MARK = " "
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    "base_failed boolean, nearest_lang string, character_distance double, word_distance double, kept boolean"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A distance check is skipped for text shorter than its guard, as the histogram is too noisy."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_character_distance: float = 0.2
    character_guard: int = 80
    max_word_distance: float = 0.25
    word_guard: int = 40


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over ``CHARACTER_CLASSES`` and ``common_words``, with a final bin for other words."""

    lang: str | None
    character_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def build_language_references(
    docs: DataFrame, min_word_share: float = MIN_WORD_SHARE
) -> list[LanguageReference]:
    """Build reference histograms per ``lang`` from all of ``docs``. Null is included only if it is the sole language.

    A word is common if it accounts for at least ``min_word_share`` of its language, ignoring case and surrounding
    punctuation. This bounds the vocabulary size. Words containing ``SYMBOLS`` are excluded so that spam does not
    contaminate the references. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    terms = count_terms(docs, partial(_reference_terms, _class_table()))
    terms = checkpoint_and_clean_shuffle(
        terms.withColumn("lang", F.struct("lang")), "word-counts"
    )
    is_class = F.col("term").startswith(_CLASS_MARK)
    char_counts = defaultdict(lambda: np.zeros(len(CHARACTER_CLASSES)))
    max_rows = MAX_LANGUAGES * len(CHARACTER_CLASSES)
    for (lang,), term, count in collect_bounded(
        terms.filter(is_class), max_rows, "character classes of all languages"
    ):
        char_counts[lang][
            CHARACTER_CLASSES.index(term.removeprefix(_CLASS_MARK))
        ] = count

    totals = terms.filter(F.col("term") == f"{_CLASS_MARK}word_end").selectExpr(
        "lang", "n as total"
    )
    # Safe to broadcast: there is one row per language, and the language count was bounded above.
    words = terms.filter(~is_class & (F.col("term") != "")).join(
        F.broadcast(totals), "lang"
    )
    shares = words.selectExpr("lang.lang", "term", "n / total as share").filter(
        F.col("share") >= min_word_share
    )
    common_words = defaultdict(dict)
    for lang, word, share in collect_bounded(
        shares, len(char_counts) * (int(1 / min_word_share) + 1), "common words"
    ):
        common_words[lang][word] = share

    references = []
    for lang in sorted(char_counts.keys() - {None}) or char_counts:
        word_shares = [share for _, share in sorted(common_words[lang].items())]
        word_shares = np.array([*word_shares, max(1 - sum(word_shares), 0)])
        references.append(
            LanguageReference(
                lang,
                char_counts[lang] / char_counts[lang].sum(),
                sorted(common_words[lang]),
                word_shares,
            )
        )
    return references


def _reference_terms(class_table: np.ndarray, counts: pa.RecordBatch) -> pa.Table:
    """Return normalized word counts, plus each language's character class counts as additional terms."""
    char_counts = (
        _character_counts(counts["word"], class_table) * counts["n"].to_numpy()[:, None]
    )
    counts_by_class = dict(zip(CHARACTER_CLASSES, char_counts.T, strict=True))
    table = pa.table(
        {name: counts[name] for name in counts.column_names} | counts_by_class
    )
    table = table.filter(pc.equal(table["symbol"], 0))
    totals = table.group_by("lang", use_threads=False).aggregate(
        [(name, "sum") for name in CHARACTER_CLASSES]
    )
    terms = [
        {"lang": table["lang"], "term": normalize_words(table["word"]), "n": table["n"]}
    ]
    for name in CHARACTER_CLASSES:
        terms.append(
            {
                "lang": totals["lang"],
                "term": pa.repeat(_CLASS_MARK + name, len(totals)),
                "n": totals[f"{name}_sum"],
            }
        )
    return pa.concat_tables(map(pa.table, terms))


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules | None = None,
) -> DataFrame:
    """Add quality metrics for each row's full ``text`` and a ``kept`` flag, overwriting columns with the same names.

    ``n_words``, ``word_chars`` and ``n_symbols`` are counts. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in n-grams repeated within the text. ``base_failed`` is true if
    there are too few words or too many repeated words. ``character_distance`` and ``word_distance`` range from 0 to 1
    and are measured against ``nearest_lang``, so an incorrect or null ``lang`` has no effect. Both are 0 if
    ``references`` is empty.

    Null text is treated as empty and fails. Rows are evaluated independently, so ids and duplicate rows do not affect
    the result.
    """
    return with_text_metrics(
        docs,
        partial(
            _compute_quality_metrics,
            references,
            rules or QualityRules(),
            _class_table(),
        ),
        _METRICS_SCHEMA,
    )


def excess_divergence(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon divergence in bits of each row of ``counts`` from ``expected``, minus sampling bias.

    Its square root is the Jensen-Shannon distance.
    """
    sample_sizes = np.maximum(counts.sum(axis=1), 1)
    observed = counts / sample_sizes[:, None]
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return divergence - (len(expected) - 1) / (8 * np.log(2) * sample_sizes)


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(
        probabilities * np.log2(np.where(probabilities > 0, probabilities, 1))
    ).sum(axis=-1)


def _compute_quality_metrics(
    references: list[LanguageReference],
    rules: QualityRules,
    class_table: np.ndarray,
    texts: pa.Array,
) -> dict:
    words = Words.of(texts)
    word_ids, vocab = words.encoded()
    n_words = np.diff(words.bounds)
    doc_indices = bounds_to_segment_ids(words.bounds)
    vocab_char_counts = _character_counts(vocab, class_table).T.copy()
    char_counts = np.column_stack(
        [segment_sums(counts[word_ids], words.bounds) for counts in vocab_char_counts]
    )
    word_chars = char_counts.sum(axis=1) - n_words
    n_repeat_words = segment_sums(
        _in_repeated_window(word_ids, doc_indices, rules.repeat_window), words.bounds
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )

    normalized_vocab = normalize_words(vocab)
    divergences = np.zeros((len(references) or 1, 2, len(texts)))
    for reference, (char_divergence, word_divergence) in zip(
        references, divergences, strict=False
    ):
        n_bins = len(reference.word_shares)
        bins = (
            pc.index_in(normalized_vocab, pa.array(reference.common_words, pa.string()))
            .fill_null(n_bins - 1)
            .to_numpy()
        )
        char_divergence[:] = excess_divergence(char_counts, reference.character_shares)
        word_divergence[:] = excess_divergence(
            _histograms(doc_indices, bins[word_ids], len(texts), n_bins),
            reference.word_shares,
        )
    nearest_idx = divergences.sum(axis=1).argmin(axis=0)
    character_distance, word_distance = np.sqrt(
        divergences[nearest_idx, :, np.arange(len(texts))].clip(0, 1)
    ).T
    char_check_failed = (word_chars >= rules.character_guard) & (
        character_distance > rules.max_character_distance
    )
    word_check_failed = (n_words >= rules.word_guard) & (
        word_distance > rules.max_word_distance
    )
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": char_counts[:, CHARACTER_CLASSES.index("symbol")],
        "n_dup_lines": [
            _count_duplicate_lines(text) for text in texts.cast(pa.binary()).to_pylist()
        ],
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "nearest_lang": pa.array(
            [reference.lang for reference in references] or [None], pa.string()
        ).take(nearest_idx),
        "character_distance": character_distance,
        "word_distance": word_distance,
        "kept": ~(base_failed | char_check_failed | word_check_failed),
    }


@cache
def _class_table() -> np.ndarray:
    """Build a lookup table from each code point to its index in ``CHARACTER_CLASSES``."""

    @cache
    def get_class_index(category: str) -> int:
        name = _CLASS_OF_CATEGORY.get(category) or _CLASS_OF_CATEGORY.get(
            category[0], "other"
        )
        return CHARACTER_CLASSES.index(name)

    table = np.fromiter(
        map(
            get_class_index,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    table[list(map(ord, SYMBOLS))] = CHARACTER_CLASSES.index("symbol")
    return table


def _character_counts(words: pa.Array, class_table: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(
        to_flat_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    word_indices = bounds_to_segment_ids(
        sizes_to_offsets(pc.utf8_length(words).to_numpy())
    )
    counts = _histograms(
        word_indices, class_table[code_points], len(words), len(CHARACTER_CLASSES)
    )
    counts[:, CHARACTER_CLASSES.index("word_end")] = 1
    return counts


def _histograms(
    segment_ids: np.ndarray, bins: np.ndarray, n_segments: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        segment_ids * n_bins + bins, minlength=n_segments * n_bins
    ).reshape(n_segments, n_bins)


def _in_repeated_window(
    word_ids: np.ndarray, doc_indices: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag words in n-grams that repeat within their document. N-grams are compared exactly, using prefix doubling."""
    ngram_ids = factorize_pairs(doc_indices, word_ids)
    for step in doubling_steps(window_size):
        ngram_ids = factorize_pairs(ngram_ids[:-step], ngram_ids[step:])
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    return coverage_mask(len(word_ids), starts, starts + window_size)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
