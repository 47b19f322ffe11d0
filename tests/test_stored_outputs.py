"""Tests for batch job outputs and idempotent reruns."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from sensorlane import schemas
from sensorlane.operators import changelog, codec, id_lists
from sensorlane.plans import averages, ingest, late_data, redrive, temperatures
from sensorlane.sources.id_files import read_id_folder
from sensorlane.sources.streams import StreamFolder
from sensorlane.sources.tables import read_table
from tests.support import (
    MIDNIGHT_MS,
    assert_rows,
    at,
    make_df,
    message,
    collect_sorted_rows,
    run_sql,
    settings,
    write_tables,
)


def test_published_messages_match_submissions(spark, odd_tables):
    published = ingest.publish_readings(spark, odd_tables)
    submissions_sql = """
        SELECT DISTINCT submission_id, sent_at, sensor_id, sensor_id AS id, ifnull(temperature, 0), ifnull(voltage, 0)
        FROM sensor_submissions
    """
    assert_rows(
        published.drop("partition_no", "msg_value"),
        run_sql(odd_tables, submissions_sql),
    )
    partition_by_key = {}
    for partition, key, value, *numbers in collect_sorted_rows(
        published.drop("submission_id", "msg_ts", "id")
    ):
        json_values = [
            number if math.isfinite(number) else json.dumps(number)
            for number in numbers
        ]
        assert list(json.loads(value).items()) == list(
            zip(codec.READING_FIELDS, [key, *json_values])
        )
        assert 0 <= partition < 12 and (
            key is None or partition_by_key.setdefault(key, partition) == partition
        )


def test_publish_rerun_sends_only_new_submissions(spark, tmp_path):
    stream = StreamFolder(spark, str(tmp_path), schemas.MESSAGE)
    rows = [(i, at(i), "a", 20.0, 3.5) for i in range(3)]
    for submissions in (rows[:2], rows[:2], rows):
        ingest.publish(make_df(spark, submissions, schemas.SUBMISSION), stream)
    assert collect_sorted_rows(stream.read().select("msg_offset")) == [(0,), (1,), (2,)]


def test_decode_is_idempotent_for_readings_and_quarantine(spark, tmp_path, odd_tables):
    messages = read_table(spark, odd_tables, "sensor_messages")
    readings = StreamFolder(spark, str(tmp_path / "readings"), schemas.READING)
    quarantine = StreamFolder(
        spark, str(tmp_path / "quarantine"), schemas.REJECTED_MESSAGE
    )
    for _ in range(2):
        ingest.decode(messages, readings, quarantine)
    assert list(readings.newest_first()) == list(quarantine.newest_first()) == [0]
    output_positions = (
        readings.read()
        .select(*schemas.LOG_POSITION)
        .union(quarantine.read().select(*schemas.LOG_POSITION))
    )
    assert_rows(output_positions, messages.select(*schemas.LOG_POSITION))


def test_load_ids_loads_each_line_exactly_once(spark, tmp_path):
    uploads = tmp_path / "uploads"
    uploads.mkdir()
    (uploads / "north").write_bytes(b"11\n12\n13")
    (uploads / "south").write_bytes("kühl \r\n\r#7\r\n".encode())
    (uploads / "empty").write_bytes(b"")
    stream = StreamFolder(spark, str(tmp_path / "ids"), schemas.LOADED_ID)
    for _ in range(2):
        ingest.load_ids(read_id_folder(spark, str(uploads)), stream)
    lines = [(1, "11"), (2, "12"), (3, "13"), (1, "kühl "), (2, ""), (3, "#7")]
    assert_rows(
        stream.read().filter("msg_key is null").select("line_no", "msg_value"), lines
    )


def test_read_id_folder_handles_hidden_and_special_file_names(spark, tmp_path):
    names = [
        "a b%20.txt",
        "_master.txt",
        ".north",
        "_old/list",
        "sub/_x=1",
        "sub/_metadata",
    ]
    for name in [*names, "_SUCCESS", "sub/half._COPYING_"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    files = read_id_folder(spark, str(tmp_path))
    assert_rows(
        files.select("file_name", "line"),
        [(name.rpartition("/")[2], name) for name in names],
    )
    assert_rows(files, read_id_folder(spark, str(tmp_path)))


def test_large_id_file_preserves_line_numbers_across_splits(spark, tmp_path):
    line_endings = ["\n", "\r\n", "\r", "\n\n", "\r\r\n"]
    text = "".join(f"ü{number}{line_endings[number % 5]}" for number in range(300))
    for name in ("master", "_master"):
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "101"}):
        lines = read_id_folder(spark, str(tmp_path))
    assert len(lines.inputFiles()) > 30
    expected = [
        (name, *line)
        for name in ("master", "_master")
        for line in enumerate(text.splitlines(), 1)
    ]
    assert_rows(lines.select("file_name", "line_no", "line"), expected)


def test_redrive_retry_after_partial_failure_publishes_no_duplicates(
    spark, tmp_path, monkeypatch
):
    # The invalid payloads are synthetic test data.
    records = [
        ('k "\\', '{"voltage":2} \n'),
        ("", "{ }"),
        ("k", '{"id":null,"voltage":"x"}'),
        (None, "{}"),
        ("k", "{"),
    ]
    messages = make_df(
        spark,
        [(0, offset, at(offset), *record) for offset, record in enumerate(records)],
    )
    quarantine = redrive.Quarantine(spark, str(tmp_path / "quarantine"))
    quarantine.rejected.append(codec.rejected(codec.decode_messages(messages)), 0)
    stream = StreamFolder(spark, str(tmp_path / "stream"), schemas.MESSAGE)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(quarantine.released, "append", lambda *args: 1 / 0)
        quarantine.redrive(redrive.id_from_key(), stream)
    for _ in range(2):
        reasons = quarantine.redrive(redrive.id_from_key(), stream)
    published = codec.readings(stream.read()).select("msg_ts", "id", "voltage")
    assert collect_sorted_rows(published) == [(at(0), 'k "\\', 2.0), (at(1), "", 0.0)]
    assert collect_sorted_rows(reasons) == [
        (0, 2, "bad_number"),
        (0, 3, "bad_id"),
        (0, 4, "malformed"),
    ]
    assert_rows(quarantine.read().select("msg_key", "msg_value"), records[2:])


def test_audit_distinguishes_stale_from_wrong_averages(spark, tmp_path):
    published = {"right": 2.0 + 1e-12, "stale": 1.0, "wrong": 3.0, "unexpected": 2.0}
    readings = [
        (key, value)
        for value in (1.0, 3.0)
        for key in ("right", "stale", "wrong", "missing")
    ]
    window = {"start": MIDNIGHT_MS, "end": MIDNIGHT_MS + 300_000}
    updates = [
        (key, json.dumps({"average": average, **window}))
        for key, average in published.items()
    ]
    data_dir = write_tables(
        tmp_path,
        old_sensor_messages=[
            message(offset, 0, *reading) for offset, reading in enumerate(readings)
        ],
        average_messages=[
            (0, offset, at(0), *update) for offset, update in enumerate(updates)
        ],
    )
    mismatches = late_data.average_stream_audit(spark, data_dir).filter(
        F.col("start_ms") == MIDNIGHT_MS
    )
    assert_rows(
        mismatches.select("msg_key", "status"),
        [(key, key) for key in ("stale", "wrong", "missing", "unexpected")],
    )


def test_merge_load_is_order_independent_and_idempotent(spark, tmp_path):
    table = averages.window_sums_table(spark, str(tmp_path))
    loads = {
        "first": [message(0, 5, "a", 1.0)],
        "second": [message(1, 6, "a", 2.0), message(2, 7, "a", 4.0)],
    }
    for name in ("second", "first", "second"):
        averages.merge_load(table, make_df(spark, loads[name]), name)
    assert (
        collect_sorted_rows(table.read().select("temperature_sum", "n_readings"))
        == [(7.0, 3)] * 5
    )


def test_upsert_corrections_matches_backfill_and_is_idempotent(
    spark, tmp_path, odd_tables
):
    table = late_data.averages_table(spark, str(tmp_path))
    table.upsert_load(late_data.no_grace_replay(spark, odd_tables), "live")
    backfill = averages.hopping_average_backfill(spark, odd_tables)
    assert not late_data.upsert_corrections(table, backfill).isEmpty()
    assert_rows(table.read(), backfill)
    assert late_data.upsert_corrections(table, backfill).isEmpty()


def test_rollup_rerun_replaces_only_affected_day(spark, tmp_path):
    first_run = [
        (1, at(-60), "a", 1.0, 3.0),
        (2, at(60), "a", 2.0, 3.0),
        (3, at(60), "gone", 3.0, 3.0),
    ]
    for submissions in (first_run, [(4, at(7200), "a", 9.0, 3.0)]):
        temperatures.write_rollups(
            make_df(spark, submissions, schemas.SUBMISSION), str(tmp_path)
        )
    assert_rows(
        temperatures.read_rollups(spark, str(tmp_path)).select(
            "grain", "period_start", "average"
        ),
        [
            ("hour", at(-3600), 1.0),
            ("day", at(-86_400), 1.0),
            ("hour", at(7200), 9.0),
            ("day", at(0), 9.0),
        ],
    )


def test_rollup_rerun_keeps_existing_files_and_read_prunes_partitions(spark, tmp_path):
    submissions = make_df(
        spark,
        [(1, at(-60), "a", 1.0, 3.0), (2, at(60), "a", 2.0, 3.0)],
        schemas.SUBMISSION,
    )
    temperatures.write_rollups(submissions, str(tmp_path))
    paths_before = set(tmp_path.rglob("*"))
    temperatures.write_rollups(submissions, str(tmp_path))
    assert paths_before < set(tmp_path.rglob("*"))

    day = int(f"{at(60):%Y%m%d}")
    rollups = temperatures.read_rollups(spark, str(tmp_path), [day])
    assert_rows(rollups.select("grain", "average"), [("hour", 2.0), ("day", 2.0)])
    assert all(f"/day={day}/" in file for file in rollups.inputFiles())


def test_compaction_preserves_current_snapshot(spark, odd_tables):
    changes = read_table(spark, odd_tables, "allowed_changes")
    compacted = changelog.compact(changes)
    assert compacted.count() < codec.drop_null_keys(changes).count()
    assert_rows(
        changelog.get_current_snapshot(compacted),
        changelog.get_current_snapshot(changes),
    )


def test_reconciliation_messages_resolve_all_differences(spark, tmp_path, odd_tables):
    files = read_table(spark, odd_tables, "allowed_id_files")
    log = StreamFolder(spark, str(tmp_path), schemas.LOG_ENTRY)
    log.append(read_table(spark, odd_tables, "allowed_changes"), 0)
    log.append(id_lists.to_changelog_messages(id_lists.reconcile(files, log.read())), 1)
    assert not log.read_batches([1]).isEmpty()
    assert id_lists.reconcile(files, log.read()).isEmpty()


def test_empty_allowlist_allows_no_readings(spark):
    allowed_keys = id_lists.get_listed_keys(
        make_df(spark, [(0, at(0), "a", None)], schemas.LOG_ENTRY)
    )
    flagged = changelog.with_allowed_flag(
        make_df(spark, [message(0, 0, "a"), message(1, 0, None)]), allowed_keys
    )
    assert collect_sorted_rows(flagged.select(F.col("allowed"))) == [(False,), (False,)]
