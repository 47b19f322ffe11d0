"""Synthetic edge-case test data for a small sensor fleet, including deliberately corrupted payloads.

One hot key accounts for a third of the rows. Timestamps fall on, or a microsecond from, window, hour and gap boundaries.
"""

from __future__ import annotations

import json
import math
import random
from datetime import timedelta

from tests.support import MIDNIGHT_MS, at, payload

HOT_KEY = "00000000"
LOOK_ALIKE_IDS = ["", " 17", "17", "tx-a", "TX-A", "#9", " #9", "＃9"]
IDS = [*LOOK_ALIKE_IDS, 'rack "b"\\1', "kühl", "温度🌡", "\uffff", "x" * 300, "a:b,c}"]
SITES = ["site-1/office", "site-1/cellar", "site-2", "", None]
UNUSUAL_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "BOOT watchdog",
    '[{"id":"17"}]',
    "{'id':'17'}",
    '{"id":"17","temperature":1.5,"volt',
    '{"id":"17","voltage":NaN}',
    '{"id":"17","voltage":2.5,}',
    '{"id":"17","voltage":2.5} trailing',
    '{"id":"17"}{"id":"18"}',
    '{"id":null,"voltage":2}',
    '{"id":1.5,"voltage":2}',
    '{"id":true}',
    '{"ID":"17"}',
    '{"id":"17","voltage":"low"}',
    '{"id":"17","voltage":" 2.5"}',
    '{"id":"17","voltage":true}',
    '{"id":"17","temperature":{"c":3}}',
    '{"id":17,"temperature":26,"voltage":3}',
    '{"id":"17"}',
    '{"id":"tx-a","temperature":null,"Voltage":3.3,"ok":false}',
    '{"id":"#9","temperature":"27.5","voltage":"2.6"}',
    '{"voltage":9,"id":"kühl","voltage":2.75,"temperature":4e-4}',
    '{"relay":{"id":"#gw","voltage":1.2},"\\u0069d":"relayed","temperature":1.25E7,"voltage":3.1,"hops":[1,2]}',
    '\n{ "id" : "17" ,\t"temperature" : -0.0 , "voltage" : 3.0 }\r\n',
]


def _random_sensor_id(rng: random.Random) -> str:
    return HOT_KEY if rng.random() < 1 / 3 else rng.choice(IDS)


def _maybe_edge_case(rng: random.Random, default, *edge_cases, share: float = 0.05):
    return rng.choice(edge_cases) if rng.random() < share else default


def _jittered_timestamp(rng: random.Random, seconds: float):
    return at(seconds) + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1, 1500]))


def _sensor_messages(rng: random.Random) -> list[tuple]:
    rows, offset = [], 2**40
    for i in range(900):
        offset += _maybe_edge_case(rng, 1, 2, 10**9)
        if rows and rng.random() < 0.04:
            partition, _, *duplicate_fields = rng.choice(rows)
            rows.append((partition, offset, *duplicate_fields))
            continue
        sensor_id = (
            _random_sensor_id(rng) if i < 450 else rng.choice([HOT_KEY] * 5 + IDS[:9])
        )
        seconds = (
            i // 8 * 30
            - 1800
            + _maybe_edge_case(
                rng, 0, -30, -60, -150, -300, -420, -80_000, 180, share=0.15
            )
        )
        temperature = _maybe_edge_case(
            rng,
            round(rng.uniform(-5, 40), 2),
            "NaN",
            "Infinity",
            "-Infinity",
            share=0.01,
        )
        voltage = _maybe_edge_case(
            rng, rng.choice([2.5, 2.99, 3.0, 3.4]), "NaN", "-Infinity"
        )
        value = _maybe_edge_case(
            rng, payload(sensor_id, temperature, voltage), *UNUSUAL_PAYLOADS, share=0.12
        )
        partition = _maybe_edge_case(rng, len(sensor_id) % 3, 0, 1, 2)
        rows.append(
            (
                partition,
                offset,
                _jittered_timestamp(rng, seconds),
                _maybe_edge_case(rng, sensor_id, None),
                value,
            )
        )
    return [*rows, (7, 5, at(0), None, None), (8, 5, at(0), "alone", payload("alone"))]


def _submissions(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(1500):
        seconds = (
            i // 8 * 1800
            - 4 * 86_400
            + _maybe_edge_case(rng, 0, -1800, -3600, -100_000)
        )
        is_stuck = i // 100 % 4 == 0
        temperature = 21.5 if is_stuck else round(rng.gauss(20, 1.5), 3)
        voltage = round(4.0 - i % 400 / 300 + rng.choice([0, 0.01]), 2)
        rows.append(
            (
                5_000_000_000 + 3 * i,
                _jittered_timestamp(rng, seconds),
                _maybe_edge_case(rng, _random_sensor_id(rng), None),
                _maybe_edge_case(
                    rng, temperature, None, math.nan, math.inf, 85.0, -127.0, 31.0
                ),
                _maybe_edge_case(rng, voltage, None, math.nan, -math.inf, 2.5, 3.0),
            )
        )
    return [
        *rows,
        *rng.choices(rows, k=40),
        *[rows[700]] * 60,
        (1, at(-90_000), "once", 1.0, 3.2),
    ]


def _id_files(rng: random.Random) -> list[tuple]:
    texts = [
        None,
        "",
        "\n",
        "\r\n\r\n",
        "17",
        "17\n",
        "17\r\n tx-a \r#9\n\n17\r",
        "a\u2028b\x0bc\x85\nkühl\n\r",
    ]
    return [
        (10 - n, f"list-{n % 5}", at(rng.choice([0, 60])), text)
        for n, text in enumerate(texts * 2)
    ]


def _log(rng: random.Random, n_rows: int, make_key, make_value) -> list[tuple]:
    return [
        (
            3 * i,
            _jittered_timestamp(rng, rng.randrange(-60, 60) * 30 - 90_000 * (i < 30)),
            make_key(),
            make_value(),
        )
        for i in range(n_rows)
    ]


def _average_messages(rng: random.Random) -> list[tuple]:
    unusual_payloads = [
        None,
        "{}",
        '{"average":null,"start":60000}',
        '{"average":"2.5"}',
        '{"average":1,"start":1.0}',
        '{"aver',
    ]
    rows = []
    for i in range(200):
        start_ms = MIDNIGHT_MS + rng.randrange(-6, 2) * 60_000
        average = _maybe_edge_case(
            rng,
            round(rng.uniform(-30, 30), 3),
            "NaN",
            "-Infinity",
            20.115,
            -0.001,
            7,
            share=0.2,
        )
        value = json.dumps(
            {"average": average, "start": start_ms, "end": start_ms + 300_000},
            separators=(",", ":"),
        )
        key = _maybe_edge_case(rng, _random_sensor_id(rng), None)
        rows.append(
            (
                i % 2,
                i // 2,
                at(-i),
                key,
                _maybe_edge_case(rng, value, *unusual_payloads, share=0.15),
            )
        )
    return rows + rng.choices(rows, k=20)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    messages = _sensor_messages(rng)
    commit_offsets = [
        None,
        0,
        2**62,
        *(offset for _, offset, *_ in rng.choices(messages, k=8)),
    ]
    subscribers = ["alerting", "Alerting", "a/b c"]
    tables = {
        "sensor_messages": messages,
        "sensor_submissions": _submissions(rng),
        "allowed_id_files": _id_files(rng),
        "allowed_ids": _log(
            rng,
            70,
            lambda: None,
            lambda: rng.choice([HOT_KEY, None, *IDS[2:4], *IDS[5:], ""]),
        )[25:],
        "allowed_changes": _log(
            rng,
            200,
            lambda: _maybe_edge_case(rng, _random_sensor_id(rng), None, "unused"),
            lambda: rng.choice(SITES),
        ),
        "average_messages": _average_messages(rng),
        "subscriber_commits": [
            (
                i,
                rng.choice(subscribers),
                rng.choice([0, 1, 2, 5]),
                rng.choice(commit_offsets),
                at(-i),
            )
            for i in range(20)
        ],
    }
    tables["old_sensor_messages"] = messages[300:600]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
