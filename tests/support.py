"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sensorlane import schemas
from sensorlane.operators.ordered import MIN_SLICE_ROWS_SETTING
from sensorlane.operators.skew import MAX_GROUP_ROWS_SETTING
from sensorlane.sources.streams import StreamFolder
from sensorlane.sources.tables import SCHEMAS

MIDNIGHT = datetime(2025, 3, 10, tzinfo=UTC)
MIDNIGHT_MS = int(MIDNIGHT.timestamp()) * 1000

# Lower the skew thresholds so that groups of a few dozen rows count as too large for one task.
TINY_GROUP_SETTINGS = {MIN_SLICE_ROWS_SETTING: "1", MAX_GROUP_ROWS_SETTING: "150"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def payload(sensor_id, temperature=20.0, voltage=3.5) -> str:
    return json.dumps(
        {"id": sensor_id, "temperature": temperature, "voltage": voltage},
        separators=(",", ":"),
    )


def message(
    offset: int,
    seconds: float,
    key: str | None,
    temperature=20.0,
    voltage=3.5,
    partition: int = 0,
) -> tuple:
    """Build a sensor message row that uses its key as the payload id."""
    return (
        partition,
        offset,
        at(seconds),
        key,
        payload("unkeyed" if key is None else key, temperature, voltage),
    )


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in (column.split() for column in schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = schemas.MESSAGE
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema))


def send(stream: StreamFolder, rows) -> None:
    schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in stream.schema
    )
    stream.append(
        make_df(stream.spark, rows, schema).coalesce(2), stream.next_batch_id()
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Doubles are compared last, since their final digits depend on summation order."""

    def sort_key(row):
        exact_key = [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]
        return exact_key, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, (DataFrame, pa.Table))
        else in_order(expected)
    )
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} instead of {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
