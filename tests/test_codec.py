"""Tests for decoding, encoding and log formatting. All payloads, including the corrupted ones, are synthetic."""

from __future__ import annotations

import json
import math
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.functions import strict_json, text
from sensorlane.operators import codec, traffic
from tests.odd_fleet import IDS, UNUSUAL_PAYLOADS
from tests.support import assert_rows, at, make_df, message, payload


class RawJsonNumber(str):
    """The original text of a JSON number literal."""


def parse_strict_object(value: str) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            value,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def decode_in_python(value: str | None) -> tuple:
    if value is None:
        return "null_value", None, None, None
    fields = parse_strict_object(value)
    if fields is None:
        return "malformed", None, None, None
    sensor_id = fields.get("id")
    if (
        not isinstance(sensor_id, str)
        or isinstance(sensor_id, RawJsonNumber)
        and not re.fullmatch(r"-?\d+", sensor_id)
    ):
        return "bad_id", None, None, None
    numbers = [
        "0" if fields.get(name) is None else fields[name]
        for name in ("temperature", "voltage")
    ]
    number_pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity"
    if not all(
        isinstance(number, str) and re.fullmatch(number_pattern, number)
        for number in numbers
    ):
        return "bad_number", None, None, None
    return None, str(sensor_id), *map(float, numbers)


TRICKY_PAYLOADS = [
    *UNUSUAL_PAYLOADS,
    *(
        json.dumps(
            {"id": key, "temperature": -1.5e3, "voltage": 3},
            ensure_ascii=False,
            separators=",:",
        )
        for key in IDS
    ),
    '{"id":-0,"temperature":1e400,"voltage":"-1e400"}',
    '{"id":123456789012345678901234567890123456789012345678901234567890}',
    '{"id":1e3}',
    '{"id":"~a","~id":"b","voltage":"~2"}',
    '{"id":"~a","voltage":"2\\n"}',
    '{"id":"a","id":null}',
    '{"id":"a","voltage":2,"voltage":null}',
    '{"id":"a","x":{"y":1,"y":[{"z":"]}"}]}}',
    '{"id":"a"},{"end":"end"}]}',
    '{"id":"a"}],"items":[{"id":"b"}',
    '{"id":"a"}],"error":null,"more":[{"id":"b"}',
    '{"id":"a","voltage":02}',
    '{"id":"a","voltage":+2}',
    '{"id":"a","voltage":.5}',
    '{"id":"a","voltage":"0x10"}',
    '{"id":"a","voltage":"2d"}',
    '{"id":"a","voltage":"nan"}',
    '{"id":"a",1:2}',
    '{"id":"a"} /* comment */',
    '\ufeff{"id":"a"}',
    '{"id":"tab\tinside","temperature":1,"voltage":1}',
    '{"id":"\\u0000\\ud83c\\udf21\\/"}',
    '{"id":"bad \\x escape"}',
]


def generate_mutated_payloads(count: int) -> list[str]:
    rng = random.Random(3)
    originals = [
        value for value in TRICKY_PAYLOADS if value and "\\ud" not in value
    ] + [payload("17", 21.5, 2.5)] * 20
    mutated = []
    for _ in range(count):
        value = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(value) + 1)
            token = rng.choice(["", *'"\\{}[],:-+.e01 \n~', "null"])
            value = value[:position] + token + value[position + rng.randint(0, 2) :]
        mutated.append(value)
    return mutated


def as_messages(spark, values):
    return make_df(
        spark, [(0, offset, at(0), "key", value) for offset, value in enumerate(values)]
    )


def test_decoding_matches_strict_parser(spark):
    payloads = TRICKY_PAYLOADS + generate_mutated_payloads(20_000)
    decoded = codec.decode_messages(as_messages(spark, payloads))
    reading_cols = (
        F.when(F.col("reason").isNull(), F.col(name)).alias(name)
        for name in codec.READING_FIELDS
    )
    expected = [
        (offset, value, *decode_in_python(value))
        for offset, value in enumerate(payloads)
    ]
    assert_rows(
        decoded.select("msg_offset", "msg_value", "reason", *reading_cols), expected
    )


@pytest.mark.parametrize("max_parsed_bytes", [strict_json.MAX_PARSED_BYTES, 0])
def test_field_profile_matches_strict_parser(spark, monkeypatch, max_parsed_bytes):
    monkeypatch.setattr(strict_json, "MAX_PARSED_BYTES", max_parsed_bytes)
    payloads = TRICKY_PAYLOADS + generate_mutated_payloads(3000)
    types = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    objects = (parse_strict_object(value) or {} for value in payloads if value)
    counts = Counter(
        (name, types[type(field)])
        for fields in objects
        for name, field in fields.items()
    )
    profile = traffic.profile_payload_fields(as_messages(spark, payloads))
    assert_rows(
        profile.select("field_name", "json_type", "n_messages"),
        [(*key, n) for key, n in counts.items()],
    )


def test_long_payloads_are_parsed_without_truncation(spark):
    long_payload = json.dumps(
        {"trace": 'step "7" \\ ' * 50_000, "id": "late", "voltage": 2.5}
    )
    decoded = codec.decode_messages(
        as_messages(spark, [long_payload, long_payload[:-40], "9" * 200_000])
    )
    assert_rows(
        decoded.select("msg_offset", "reason"),
        [(0, None), (1, "malformed"), (2, "malformed")],
    )
    assert_rows(
        codec.filter_valid_readings(decoded).select("id", "voltage"), [("late", 2.5)]
    )


def test_strict_mode_error_reports_partition_and_offset(spark):
    valid_messages = [message(1, 0, "a"), message(9, 0, "b")]
    assert codec.strict_readings(make_df(spark, valid_messages)).count() == 2
    with pytest.raises(PySparkException, match="partition 4 at offset 77: malformed"):
        codec.strict_readings(
            make_df(spark, [*valid_messages, (4, 77, at(0), "c", "not json")])
        ).count()


def test_submissions_round_trip_through_codec(spark):
    numbers = [
        21.37,
        -0.0,
        1e-300,
        1.7976931348623157e308,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    sensor_ids = [*IDS, "line\nbreak", "\x00"]
    rows = [
        (n, at(n), key, numbers[n % 8], numbers[n // 2 % 8])
        for n, key in enumerate(sensor_ids)
    ]
    messages = codec.encode_submissions(make_df(spark, rows * 2, schemas.SUBMISSION))
    expected = [
        (n, ts, key, key, *(0.0 if x is None else x for x in values))
        for n, ts, key, *values in rows
    ]
    assert_rows(codec.readings(messages).drop("partition_no"), expected)


def test_format_double_uses_shortest_representation(spark):
    def format_in_python(number: float) -> str:
        if number == 0 or 1e-3 <= abs(number) < 1e7:
            return repr(number)
        digits, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
        return f"{digits if '.' in digits else digits + '.0'}E{int(exponent)}"

    rng = random.Random(1)
    numbers = [
        20.0,
        -0.0,
        4e-4,
        1e-3,
        1e7,
        9999999.5,
        2e23,
        2.82879384806159e17,
        2.0**-30,
        0.1 + 0.2,
    ]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-12, 16) for _ in range(2000)]
    expected = [*map(format_in_python, numbers), "NaN", "Infinity", "-Infinity"]
    doubles = make_df(
        spark,
        enumerate([*numbers, math.nan, math.inf, -math.inf]),
        "n bigint, x double",
    )
    assert_rows(
        doubles.select("n", text.format_double(F.col("x"))), enumerate(expected)
    )


@pytest.mark.parametrize(
    ("key", "value", "line"),
    [
        (
            "a",
            '{"average":20.115,"start":86340000,"end":86640000}',
            "20.12 for 23:59:00-00:04:00 for id a",
        ),
        (
            None,
            '{"end":1999,"average":"-Infinity","start":-1}',
            "-Infinity for 23:59:59-00:00:01 for id null",
        ),
        ("100%s", "{}", "0.00 for 00:00:00-00:00:00 for id 100%s"),
        ("a", None, "null for id a"),
    ],
)
def test_format_average_line(spark, key, value, line):
    decoded = codec.decode_averages(make_df(spark, [(0, 0, at(0), key, value)]))
    assert_rows(
        decoded.select("reason", text.format_average_line()),
        [(None, f"Received average {line} on average-temps")],
    )


def test_invalid_averages_have_rejection_reason(spark):
    reasons = {
        '{"average":1.5,"start":0,"en': "malformed",
        '{"average":NaN,"start":0,"end":1}': "malformed",
        '{"average":"1.5","start":0,"end":1}': "bad_number",
        '{"average":1.5,"start":"0","end":1}': "bad_number",
        '{"start":0.5}': "bad_number",
        '{"average":1.5,"start":0,"end":99999999999999999999}': "bad_number",
    }
    assert_rows(
        codec.decode_averages(as_messages(spark, reasons)).select(
            "msg_value", "reason"
        ),
        reasons.items(),
    )


def test_ignores_unknown_fields_with_deep_nesting_or_long_names(spark):
    nested = '[{"a":' * 1100 + "1" + "}]" * 1100
    name = "n\\u00e9温" * 20_000
    fields = {
        f'"x":{nested}': None,
        f'"{name}" :{{"{name}":1}}': None,
        f'"x":{nested}]': "malformed",
    }
    fields[f'"{name}\\q":1'] = "malformed"
    rows = [
        (0, n, at(0), "a", f'{{"id":"{"7" * 60_000}",{field},"voltage":2.5}}')
        for n, field in enumerate(fields)
    ]
    decoded = codec.decode_messages(make_df(spark, rows))
    assert_rows(decoded.select("msg_offset", "reason"), enumerate(fields.values()))
    assert_rows(
        codec.filter_valid_readings(decoded).select(F.length("id"), "voltage"),
        [(60_000, 2.5)] * 2,
    )


def test_format_two_decimals_rounds_from_shortest_representation(spark):
    numbers = [
        2e23,
        -2e23,
        1e15,
        1e15 + 0.25,
        1e15 - 0.125,
        1.7976931348623157e308,
        2.0**62,
        20.115,
        5e-324,
    ]
    with localcontext(prec=400, rounding=ROUND_HALF_UP):
        expected = [(f"{Decimal(repr(number)):.2f}",) for number in numbers]
    actual = make_df(spark, zip([*numbers, math.inf, math.nan]), "x double").select(
        text.format_two_decimals(F.col("x"))
    )
    assert_rows(actual, [*expected, ("Infinity",), ("NaN",)])


def test_format_two_decimals_matches_half_up_rounding_near_ties(spark):
    rng = random.Random(2)
    ties = [(rng.randrange(10 ** rng.randint(0, 13)) + 0.5) / 100 for _ in range(1000)]
    magnitudes = [
        0.0,
        0.004,
        0.01,
        0.996,
        99.999,
        1e9,
        *(math.nextafter(tie, 0) for tie in ties),
    ]
    magnitudes += [
        tie + delta
        for tie in ties
        for delta in (0, 1e-5, -1e-5, 2e-5, -2e-5, rng.random())
    ]
    numbers = [*magnitudes, *(-magnitude for magnitude in magnitudes)]
    with localcontext(rounding=ROUND_HALF_UP):
        expected = [f"{Decimal(repr(number)):.2f}" for number in numbers]
    actual = make_df(spark, enumerate(numbers), "n bigint, x double").select(
        "n", text.format_two_decimals(F.col("x"))
    )
    assert_rows(actual, enumerate(expected))


def test_format_average_line_codegen_stays_within_jit_limit(spark, capsys):
    averages = spark.range(1).selectExpr(
        "string(id) msg_key", "rand() average", "id start_ms", "id end_ms"
    )
    averages.select(text.format_average_line()).explain("codegen")
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


def test_field_profile_handles_deep_nesting_and_long_names(spark):
    value = f'{{"deep":{"[" * 1100}{"]" * 1100},"{"n" * 60_000}":null}}'
    profile = traffic.profile_payload_fields(
        make_df(spark, [(0, 0, at(0), "a", value)])
    )
    assert_rows(
        profile.select("field_name", "json_type"),
        [("deep", "array"), ("n" * 60_000, "null")],
    )
