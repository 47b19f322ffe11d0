"""A fake data source with the Kafka connector's columns and options that stores each topic in a JSON Lines file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

SENT_AT = datetime(2025, 3, 10, tzinfo=UTC)


@dataclass
class SentCommitMessage(WriterCommitMessage):
    lines: str


class Topic(DataSourceReader, DataSourceWriter):
    def __init__(self, options):
        self.file = Path(
            options["folder"], options.get("subscribe") or options["topic"]
        )
        self.file.touch()

    def records(self) -> list[tuple]:
        records = []
        for offset, line in enumerate(self.file.read_text().splitlines()):
            *key_and_value, partition, headers = json.loads(line)
            key, value = (
                None if text is None else text.encode() for text in key_and_value
            )
            records.append(
                (
                    key,
                    value,
                    partition,
                    offset,
                    SENT_AT,
                    [(name, text.encode()) for name, text in headers],
                )
            )
        return records

    def read(self, partition):
        return iter(self.records())

    def write(self, rows) -> SentCommitMessage:
        records = ([row.key, row.value, row.partition, row.headers] for row in rows)
        return SentCommitMessage(
            "".join(
                json.dumps(record, default=lambda data: data.decode()) + "\n"
                for record in records
            )
        )

    def commit(self, messages) -> None:
        with self.file.open("a") as file:
            file.write("".join(message.lines for message in messages))


class Subscription(DataSourceStreamReader):
    def __init__(self, options):
        self.topic = Topic(options)
        self.start = options["startingOffsets"]

    def initialOffset(self) -> dict:
        return self.latestOffset() if self.start == "latest" else {"next": 0}

    def latestOffset(self) -> dict:
        return {"next": len(self.topic.records())}

    def partitions(self, start, end) -> list[InputPartition]:
        return [InputPartition(slice(start["next"], end["next"]))]

    def read(self, partition):
        return iter(self.topic.records()[partition.value])


class StandInConnector(DataSource):
    def schema(self) -> str:
        headers = "headers array<struct<key: string, value: binary>>"
        return f"key binary, value binary, partition int, offset bigint, timestamp timestamp, {headers}"

    def reader(self, schema) -> Topic:
        return Topic(self.options)

    def writer(self, schema, overwrite) -> Topic:
        return Topic(self.options)

    def streamReader(self, schema) -> Subscription:
        return Subscription(self.options)
