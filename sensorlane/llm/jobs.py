"""Jobs that run each corpus operator with production settings on a directory of tables.

Deduplicated texts are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlane.llm import (
    embedding_dedup,
    html_extraction,
    language_id,
    mixing,
    packing,
    quality,
    simhash_dedup,
    substring_dedup,
    suffix_array_dedup,
    token_counts,
)
from sensorlane.llm.batches import text_or_empty
from sensorlane.llm.tables import read_corpus_table
from sensorlane.llm.tokenizing import token_pieces, tokenizer_file
from sensorlane.llm.words import WORD, normalize_whitespace

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
LANGUAGE_FOLDS = 5

_N_REMOVED = "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) as n_removed"

# Reference implementation of ``repeated_passages`` in plain DuckDB SQL, which checks every sliding window.
REPEATED_PASSAGES_SQL = rf"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD}') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows),
cut AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT
    doc_id,
    count(word) AS n_words,
    count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents
LEFT JOIN cut USING (doc_id)
GROUP BY doc_id
"""


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings by cosine similarity, and flag the smallest id in each group as ``kept``."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return groups.withColumn("kept", F.expr("vec_id <=> component_id"))


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens with a unigram model, to estimate the token budget of a training run."""
    scores = token_counts.read_unigram_scores(
        tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    )
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), scores
    )
    return counts.select("doc_id", "n_words", "n_tokens", "log_prob")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return articles.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "by_template",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokenized documents into training sequences, and return the position of each chunk."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all long byte strings that occur more than once, and summarize the result for each document."""
    deduplicated = suffix_array_dedup.remove_repeated_bytes(
        _read_texts(spark, data_dir)
    )
    return deduplicated.selectExpr(
        "doc_id",
        "cast(nvl(octet_length(text), 0) as bigint) as n_bytes",
        _N_REMOVED,
        "cast(size(removed) as bigint) as n_spans",
        "sha2(nvl(kept_text, X''), 256) as kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources according to their weights, and report the number of words sampled from each document."""
    mix = mix_documents(read_corpus_table(spark, data_dir, "documents"))
    return mix.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in earlier documents, and summarize the result for each document."""
    return substring_dedup.remove_repeated_passages(
        _read_texts(spark, data_dir)
    ).select(
        "doc_id",
        F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("n_words"),
        F.expr(_N_REMOVED),
        F.sha2(normalize_whitespace(text_or_empty("kept_text")), 256).alias(
            "kept_sha256"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds, flagging the other as held out.

    Documents with a null id belong to no fold, so they are in neither the training set nor the holdout set.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS
    predictions = language_id.identify_languages(
        docs, language_id.train_language_model(docs.filter(fold != 0))
    )
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of the first document in its near-duplicate group."""
    groups = simhash_dedup.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the repetition rules and its language reference, and flag whether to keep it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.evaluate_quality(
        docs, quality.build_language_references(docs)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("nearest_lang", "character_distance", "word_distance"),
    )


def mix_documents(docs: DataFrame) -> mixing.Mix:
    """Mix ``docs`` using the production source weights."""
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_SCALE, MAX_EPOCHS)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, returning each chunk's sequence position and a checksum instead of its token ids."""
    chunks = token_pieces(
        docs,
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return packing.pack_best_fit(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


JOBS = (
    page_main_text,
    document_languages,
    document_quality,
    simhash_near_duplicates,
    embedding_near_duplicates,
    repeated_passages,
    repeated_byte_strings,
    unigram_token_counts,
    source_mix,
    packed_sequences,
)
