"""Small test corpora. All texts are synthetic, including the edge cases and malformed ones."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

TEXTS = "doc_id bigint, text string"
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Synthetic languages, each defined by its stop words and the syllables used to generate other words.
LANGUAGES = {
    "aa": ("the of and to in".split(), "th er on an re he ing ed st".split()),
    "bb": ("der die und das mit".split(), "sch ein ung keit ver ö ü tz pf".split()),
    "cc": ("el los que por con".split(), "ción ado ñ ue ll rr ga jo mi".split()),
}

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "doc row key size seed node item start length offset piece repeats removed kept kept_text cut score lang_pred "
    "fingerprint component_id n_words n_tokens target taken sequence_id host tokens cell usable _doc _measures"
).split()


def generate_prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    stop_words, syllables = LANGUAGES[lang]

    def generate_word() -> str:
        return (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(
        generate_word() + ("." if rng.random() < 0.08 else "") for _ in range(n_words)
    )


def edge_case_texts() -> list[tuple]:
    """Return rows with null, empty and long texts, unusual whitespace, null ids, and duplicate texts, rows and ids."""
    rng = random.Random(3)
    passage, duplicate_text, duplicate_row_text = (
        generate_prose(rng, 90) for _ in range(3)
    )
    return [
        (-(2**63), None),
        (1, ""),
        (2, " \t\r\n\x0b\x0c "),
        (3, "one"),
        (4, "Ä b c\x1cd\x00e  😀\u0085f <|endoftext|> it's   'tis\n\n \n12,5 İ   x "),
        (5, f"{generate_prose(rng, 30)}\n{passage}\n\n{generate_prose(rng, 30)}\n"),
        (
            6,
            f"{generate_prose(rng, 40, 'bb')} {passage.replace(' ', chr(9))} {generate_prose(rng, 5, 'bb')}",
        ),
        (7, duplicate_text),
        (2**63 - 1, duplicate_text),
        (None, duplicate_text),
        (None, generate_prose(rng, 50, "cc")),
        (8, duplicate_row_text),
        (8, duplicate_row_text),
        (8, f"{passage} {duplicate_row_text}"),
        (9, "ha " * 3000),
        (10, f"{generate_prose(rng, 60_000)} {passage}"),
        (11, "123 456 !!!"),
    ]


def edge_case_documents() -> list[tuple]:
    """Return ``edge_case_texts``, with nulls in the metadata columns too, followed by regular documents."""
    rng = random.Random(4)
    rows = [
        (doc_id, text, None, [None, "é", ""][i % 3], None)
        for i, (doc_id, text) in enumerate(edge_case_texts())
    ]
    for doc_id, lang in enumerate(list(LANGUAGES) * 20, 100):
        text = generate_prose(rng, rng.randint(30, 300), lang)
        rows.append(
            (doc_id, text, lang, rng.choice(["a", "a", "a", "B", "c"]), len(text))
        )
    return rows


def table(spark: SparkSession, rows: Iterable[tuple], schema: str = TEXTS) -> DataFrame:
    """Build a multi-partition DataFrame from ``rows``, with extra columns named after ``CLASHING_NAMES``."""
    return with_clashing_columns(make_df(spark, rows, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def generate_overlapping_texts(
    rng: random.Random, n_docs: int, vocabulary: list[str], separator: str
) -> list[tuple]:
    """Generate texts from random slices of earlier ones, producing duplicate spans of varied length and overlap."""
    docs = [rng.choices(vocabulary, k=60)]
    while len(docs) < n_docs:
        tokens = []
        for source_doc in rng.choices(docs, k=rng.randint(1, 4)):
            start = rng.randrange(len(source_doc))
            tokens += source_doc[start : start + rng.randint(1, 40)] + rng.choices(
                vocabulary, k=rng.randint(0, 3)
            )
        docs.append(tokens)
    return list(
        zip(rng.sample(range(n_docs), n_docs), map(separator.join, docs), strict=True)
    )
