"""Main text extraction for web pages, using equivalence classes to infer each host's template.

Tokens generated by the same part of a template have equal occurrence counts on every page (Arasu and
Garcia-Molina, "Extracting Structured Data from Web Pages", 2003). Extraction takes three passes over all pages:

1. Group tokens by their occurrence vectors across the host's pages. Frequent classes become candidates.
2. Validate the order and nesting of the candidates on each page, and vote for the slot that holds the article.
3. Use the valid classes as the template, and extract the non-template text from the article's slot.

The passes aggregate by host and token, so no task has to hold all the pages of a host.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlane.llm.batches import map_batches, sliced, text_or_empty
from sensorlane.llm.html_tokens import Block, Page, hash_token, tokenize_page
from sensorlane.llm.tables import checkpoint_and_clean_shuffle
from sensorlane.operators.skew import skew_safe_join

MIN_PAGES = 3
MIN_SHARE = 0.1

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and a ``by_template`` flag for each row of ``pages``.

    The text consists of the article's blocks in page order, separated by blank lines, with character references decoded
    and whitespace collapsed. To be part of a template, a class must occur on at least ``min_pages`` and ``min_share``
    of the host's pages. If no template matches, because the host has too few pages or the URL is null or has no host,
    extraction falls back to the page's own markup. HTML that is null or has no text yields an empty string. Ids do not
    affect the output, and duplicate rows get identical results.
    """
    host = F.nullif(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias("host")
    pages = pages.select(
        "page_id",
        F.col("url").cast("string"),
        host,
        text_or_empty("html").alias("html"),
    )
    templates = infer_templates(pages.where("host is not null"), min_pages, min_share)

    def extract_article(
        page: Page, tokens: list[int] | None, article_roles: list[int] | None
    ) -> tuple[str, bool]:
        template_tokens = set(tokens or ())
        page_roles = {element.role for element in page.elements}
        matched_role = next(
            (role for role in article_roles or () if role in page_roles), None
        )
        blocks = _article_blocks(
            page,
            (
                _detect_article_role(page, template_tokens)
                if matched_role is None
                else matched_role
            ),
            template_tokens,
        )
        return "\n\n".join(block.text for block in blocks), matched_role is not None

    pages = skew_safe_join(pages, templates, "host", "left")
    schema = "text string, by_template boolean"
    return _map_pages(
        pages, ["page_id", "url"], extract_article, ["tokens", "article_roles"], schema
    )


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the template ``tokens`` and majority-voted ``article_roles`` (highest share first) for each ``host``.

    A template holds at most ``1 / min_share`` times as many tokens as the host's average page.
    """
    classes = checkpoint_and_clean_shuffle(
        _equivalence_classes(pages, min_pages, min_share), "token-classes"
    )
    candidates = classes.groupBy("host").agg(
        F.collect_list(F.struct("class", "tokens")).alias("classes")
    )
    candidates = checkpoint_and_clean_shuffle(
        candidates.selectExpr("host", "classes.class", "classes.tokens"),
        "template-candidates",
    )

    def check_page(
        page: Page, class_ids: list[int], class_tokens: list[list[int]]
    ) -> tuple[list[tuple], int]:
        class_by_token = {
            token: class_id
            for class_id, tokens in zip(class_ids, class_tokens, strict=True)
            for token in tokens
        }
        order_hashes = hash_class_orders(page.tokens, class_by_token)
        template_tokens = {
            token
            for token, class_id in class_by_token.items()
            if order_hashes.get(class_id) is not None
        }
        return list(order_hashes.items()), _detect_article_role(page, template_tokens)

    schema = "orders array<struct<class: bigint, order: bigint>>, role bigint"
    page_checks = _map_pages(
        skew_safe_join(pages, candidates, "host"),
        ["host"],
        check_page,
        ["class", "tokens"],
        schema,
    )
    page_checks = checkpoint_and_clean_shuffle(page_checks, "template-checks")
    is_valid = F.expr("count(order) = count(*) and min(order) = max(order)").alias(
        "is_valid"
    )
    valid_classes = (
        page_checks.selectExpr("host", "inline(orders)")
        .groupBy("host", "class")
        .agg(is_valid)
        .where("is_valid")
    )
    votes = page_checks.groupBy("host", F.col("role").alias("token")).agg(
        F.count("*").alias("votes")
    )

    tokens = classes.join(valid_classes, ["host", "class"]).withColumn(
        "token", F.explode("tokens")
    )
    tokens = tokens.join(votes, ["host", "token"], "left").withColumn(
        "share", F.col("votes") / F.col("pages")
    )
    ranked_roles = F.sort_array(
        F.collect_list(F.when(F.col("share") > 0.5, F.struct("share", "token"))),
        asc=False,
    )
    article_roles = ranked_roles["token"].alias("article_roles")
    return checkpoint_and_clean_shuffle(
        tokens.groupBy("host").agg(
            F.collect_list("token").alias("tokens"), article_roles
        ),
        "templates",
    )


def _equivalence_classes(
    pages: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each host's frequent equivalence classes: ``class``, its ``tokens`` and its page count (``pages``).

    Occurrence vectors are compared by the sum of their entries' hashes, which tasks can aggregate in any order. Text
    that recurs without its own markup, or only on pages with the same subject, is treated as a duplicated article
    rather than part of the template.
    """

    def count_tokens(page: Page) -> tuple[list[tuple], int]:
        text_tokens = {block.token for block in page.blocks}
        longest_block = max(
            page.blocks, key=lambda block: block.unlinked_chars, default=None
        )
        subject = [
            block.text
            for block in page.blocks
            if block is longest_block or block.element.tag in ("h1", "h2")
        ]
        return [
            (token, n, token in text_tokens)
            for token, n in Counter(page.tokens).items()
        ], hash_token(" ".join(subject))

    schema = (
        "counts array<struct<token: bigint, n: int, is_text: boolean>>, subject bigint"
    )
    keyed_pages = pages.withColumn("page", F.xxhash64("page_id", "url", "html"))
    counts = _map_pages(keyed_pages, ["host", "page"], count_tokens, [], schema)
    token_stats = (
        counts.selectExpr("host", "page", "subject", "inline(counts)")
        .groupBy("host", "token")
        .agg(
            F.count("*").alias("pages"),
            F.sum(F.xxhash64("page", "n").cast("decimal(20, 0)")).alias("vector"),
            F.bool_and("is_text").alias("is_text"),
            (F.min("subject") < F.max("subject")).alias("subjects_differ"),
        )
    )
    host_counts = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent_tokens = skew_safe_join(
        token_stats.where(F.col("subjects_differ") & (F.col("pages") >= min_pages)),
        host_counts,
        "host",
    )
    frequent_tokens = frequent_tokens.where(
        F.col("pages") >= min_share * F.col("host_pages")
    )
    classes = frequent_tokens.groupBy("host", "pages", "vector").agg(
        F.min("token").alias("class"),
        F.collect_list("token").alias("tokens"),
        F.bool_and("is_text").alias("is_text"),
    )
    return classes.where("not is_text").select("host", "class", "tokens", "pages")


def hash_class_orders(
    tokens: list[int], class_by_token: Mapping[int, int]
) -> dict[int, int | None]:
    """Map each class on a page to a hash of its token order, or to None if the class is invalid on that page.

    A class is valid if its tokens always repeat in the same order and each repetition is nested within a single slot
    of the enclosing classes.
    """
    tokens = [token for token in tokens if token in class_by_token]
    sequences = defaultdict(list)
    for token in tokens:
        sequences[class_by_token[token]].append(token)
    orders = {class_id: list(dict.fromkeys(seq)) for class_id, seq in sequences.items()}
    invalid = {
        class_id
        for class_id, seq in sequences.items()
        if seq != orders[class_id] * (len(seq) // len(orders[class_id]))
    }

    stack = []
    for token in tokens:
        class_id = class_by_token[token]
        if class_id in invalid:
            continue
        if token == orders[class_id][0]:
            stack.append(class_id)
        while stack[-1] != class_id:
            invalid.add(stack.pop())
        if token == orders[class_id][-1]:
            stack.pop()
    return {
        class_id: None if class_id in invalid else hash_token(str(order))
        for class_id, order in orders.items()
    }


def _detect_article_role(page: Page, template_tokens: Collection[int]) -> int:
    """Return the role of the ``article`` elements with the most prose, falling back to the container with the most."""
    prose_chars = [
        0 if block.token in template_tokens else block.unlinked_chars
        for block in page.blocks
    ]
    chars_by_role = Counter()
    for element in page.elements:
        if element.tag == "article" and not element.is_furniture:
            chars_by_role[element.role] += sum(prose_chars[element.start : element.end])
    if not chars_by_role:
        for block, chars in zip(page.blocks, prose_chars, strict=True):
            chars_by_role[block.element.container] += chars
    return max(chars_by_role, key=chars_by_role.get, default=0)


def _article_blocks(
    page: Page, role: int, template_tokens: Collection[int]
) -> list[Block]:
    """Return the non-template blocks in the elements with ``role``.

    If those are not ``article`` elements and contain no ``h1``, start from the preceding headline, if any.
    """
    elements = [element for element in page.elements if element.role == role]
    blocks = [
        block
        for element in elements
        for block in page.blocks[element.start : element.end]
    ]
    if elements[0].tag != "article" and all(
        block.element.tag != "h1" for block in blocks
    ):
        preceding_blocks = [
            block
            for block in page.blocks[: elements[0].start]
            if block.token not in template_tokens
        ]
        headline_indices = [
            i for i, block in enumerate(preceding_blocks) if block.element.tag == "h1"
        ]
        if headline_indices:
            lead = preceding_blocks[headline_indices[-1] :]
            blocks = [
                lead[0],
                *(
                    block
                    for block in lead[1:]
                    if 2 * block.unlinked_chars > len(block.text)
                ),
                *blocks,
            ]
    return [block for block in blocks if block.token not in template_tokens]


def _map_pages(
    pages: DataFrame,
    passthrough_cols: list[str],
    func: Callable[..., tuple],
    arg_cols: list[str],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each tokenized page and its ``arg_cols``.

    Returns ``passthrough_cols`` followed by the result columns described by ``schema``.
    """
    result_schema = StructType.fromDDL(schema)
    result_type = pa.struct(to_arrow_schema(result_schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "html"):
            tokenized = map(tokenize_page, batch["html"].to_pylist())
            results = pa.array(
                list(
                    map(
                        func, tokenized, *(batch[name].to_pylist() for name in arg_cols)
                    )
                ),
                result_type,
            )
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *results.flatten()],
                names=[*passthrough_cols, *result_type.names],
            )

    output_schema = StructType([*pages.select(passthrough_cols).schema, *result_schema])
    return map_batches(
        pages.select(*passthrough_cols, "html", *arg_cols),
        process_batches,
        output_schema,
    )
