"""Strict parsing of JSON objects using only built-in functions.

``from_json`` alone is too permissive to validate messages: it ignores text after the first value, and once a
field is read as a string, ``"1.5"`` and ``1.5`` are indistinguishable. Both problems are solved by prefixing every
string in the payload with a marker before parsing. Each top-level field is then returned as a *token*:

* a string is ``STRING_MARKER`` followed by its unescaped text,
* a number, ``true`` and ``false`` are their literal text,
* an object or array is text that starts with ``{`` or ``[``,
* a JSON null or a missing field is SQL null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_MARKER = "~"

# The RFC 8259 number grammar, and the strings used to serialize non-finite numbers.
INTEGER = r"-?+(?:0|[1-9][0-9]*+)"
NUMBER = INTEGER + r"(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
NON_FINITE = "(?:NaN|Infinity|-Infinity)"

# The closing quote is optional so that a truncated string is scanned once, not rescanned from each escaped quote.
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+)"?'
_BARE_NUMBER = rf"(?<![0-9])({NUMBER})(?=[ \t\r\n]*+[,}}\]])"

# Input up to this size cannot exceed the parser's nesting limit for returning values as text.
MAX_PARSED_BYTES = 1900

# The parser rejects 50,000-byte field names. Valid names with at least this many characters are read as empty instead.
MAX_NAME_CHARS = 10_000
_VALID_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_LONG_NAME = rf'"{_VALID_CHARACTER}{{{MAX_NAME_CHARS},}}+"(?=[ \t\r\n]*+:)'

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "maxNestingDepth": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def _parse_with_sentinel(text: Column, item_type: str) -> Column:
    """Parse ``text`` as the first item of an array, followed by an unmarked sentinel that no payload can forge."""
    without_long_names = F.regexp_replace(text, f"{_LONG_NAME}|{_STRING}", '"$1"')
    text = F.when(F.octet_length(text) > MAX_NAME_CHARS, without_long_names).otherwise(
        text
    )
    marked = F.regexp_replace(text, _STRING, f'"{STRING_MARKER}$1"')
    quoted = F.regexp_replace(marked, f"{_STRING}|{_BARE_NUMBER}", '"$1$2"')
    wrapped = F.concat_ws("", F.lit('{"items":['), quoted, F.lit(',{"end":"end"}]}'))
    return F.from_json(wrapped, f"items array<{item_type}>, error string", _OPTIONS)


def parse_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse the fields ``names`` from ``text`` for use with ``is_object`` and ``token``. The result is never null."""
    fields_ddl = "".join(f"`{STRING_MARKER}{name}` string, " for name in names)
    return _parse_with_sentinel(text, f"struct<{fields_ddl}`end` string>")


def parse_all_fields(text: Column) -> Column:
    """Parse every top-level field of ``text`` for use with ``is_object`` and ``field_types``.

    ``text`` must not exceed ``MAX_PARSED_BYTES``. Use ``scan_field_types`` for longer input.
    """
    return _parse_with_sentinel(text, "map<string, string>")


def is_object(parsed: Column) -> Column:
    """Return whether the input was exactly one valid JSON object. The result is never null."""
    items = parsed["items"]
    has_sentinel = F.get(items, 1)["end"].isNotNull()
    return parsed["error"].isNull() & F.get(items, 0).isNotNull() & has_sentinel


def token(parsed: Column, name: str) -> Column:
    """Return the token of a top-level field, using the last occurrence if the field is duplicated."""
    return F.get(parsed["items"], 0)[STRING_MARKER + name]


def token_text(field_token: Column) -> Column:
    """Strip the marker from a string token. Other tokens are returned unchanged."""
    return F.when(
        field_token.startswith(STRING_MARKER), F.substr(field_token, F.lit(2))
    ).otherwise(field_token)


def matches_fully(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def json_type(field_token: Column) -> Column:
    """Return the name of a token's JSON type."""
    first_char = F.substring(field_token, 1, 1)
    return (
        F.when(field_token.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def field_types(parsed: Column) -> Column:
    """Return a (``field_name``, ``json_type``) struct per top-level field, in input order and including duplicates."""
    return F.transform(
        F.map_entries(F.get(parsed["items"], 0)),
        lambda entry: F.struct(
            token_text(entry["key"]).alias("field_name"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )


def scan_field_types(text: Column) -> Column:
    """Compute ``field_types`` for input of any size and depth, or return null if it is not a JSON object.

    Nested values are skipped by counting brackets rather than parsing them.
    """
    tokens = F.regexp_extract_all(
        text, F.lit(_STRING + r'|[\[\]{}]|[^\[\]{}",:\s]++'), 0
    )

    def collect_top_level(state: Column, item: Column) -> Column:
        depth = state["depth"] + F.when(item.isin("{", "["), 1).when(
            item.isin("}", "]"), -1
        ).otherwise(0)
        top_level = F.when(
            (state["depth"] == 1) & (depth > 0), F.array_append(state["top"], item)
        ).otherwise(state["top"])
        return F.struct(depth.alias("depth"), top_level.alias("top"))

    def describe_field(name: Column, value: Column) -> Column:
        unescaped = F.from_json(
            F.concat(F.lit("["), name, F.lit("]")), "array<string>", _OPTIONS
        )[0]
        return F.struct(
            unescaped.alias("field_name"),
            json_type(_as_token(value)).alias("json_type"),
        )

    def build_field_types(state: Column) -> Column:
        names, values = (_every_other(state["top"], offset) for offset in (0, 1))
        return F.zip_with(names, values, describe_field)

    initial_state = F.expr(
        "named_struct('depth', 0, 'top', cast(array() as array<string>))"
    )
    return F.when(
        is_object(parse_fields(text, ())),
        F.aggregate(tokens, initial_state, collect_top_level, build_field_types),
    )


def _as_token(value: Column) -> Column:
    return F.when(value.startswith('"'), STRING_MARKER).when(value != "null", value)


def _every_other(items: Column, first: int) -> Column:
    return F.filter(items, lambda _, index: index % 2 == first)
