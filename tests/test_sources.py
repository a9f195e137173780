"""Tests for non-Parquet sources: plain text, delimited files, Kafka records and database tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)
from eddyline.plans.words.events import WordRunningTotals
from eddyline.plans.words.texts import WordCount
from eddyline.session import default_settings
from eddyline.sources.database import DatabaseTable
from eddyline.sources.inputs import ARRIVAL_ORDER_COLUMNS, RATINGS, RAW_LINES
from eddyline.sources.topics import Topic
from tests.support import (
    assert_same_rows,
    at,
    database,
    frame,
    collect_rows,
    read_text_lines,
)


def test_counts_words_in_text_files(spark, tmp_path):
    (tmp_path / "poem.txt").write_text("The tide, the TIDE!\n\nturns")
    job = WordCount(
        spark=spark,
        source=str(tmp_path / "poem.txt"),
        source_format="text",
        output=str(tmp_path / "out"),
    )
    job.run()
    assert sorted(read_text_lines(job.counts)) == ["the,2", "tide,2", "turns,1"]


def test_text_files_stream_in_line_order(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = WordRunningTotals.over(
        spark, str(tmp_path), source=str(input_dir), source_format="text"
    )
    (input_dir / "first.txt").write_bytes(b"ebb,1,10\r\nnot an event\nebb,2,20\n")
    job.run()
    (input_dir / "second.txt").write_text("ebb,4,30")
    job.run()

    assert_same_rows(
        job.result().select("event_ms", "running_total"), [(10, 1), (20, 3), (30, 7)]
    )
    assert_same_rows(job.rejected.read().select("line"), [("not an event",)])


def test_large_streamed_file_preserves_order_across_splits(spark, tmp_path):
    (tmp_path / "words.txt").write_text(
        "".join(f"ebb,1,{event_ms}\n" for event_ms in range(1, 3001))
    )
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "4k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    }
    with default_settings(spark, small_split_conf):
        job = WordRunningTotals.over(
            spark, tmp_path, source=str(tmp_path / "words.txt"), source_format="text"
        ).run()
    assert_same_rows(
        job.result().select("event_ms", "running_total"),
        [(n, n) for n in range(1, 3001)],
    )


def test_decodes_topic_records_in_arrival_order(spark):
    rating_json = b'{"user_id": 1, "product_id": 2, "score": 4.5, "rated_at": 9}'
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    records_df = frame(
        spark,
        [("ratings", 3, 0, at(1), rating_json), ("ratings", 3, 1, at(1), b"{cut")],
        schema,
    )

    decoded_df = (
        RATINGS.decode_records(records_df)
        .orderBy(*ARRIVAL_ORDER_COLUMNS)
        .drop("msg_id")
    )
    assert collect_rows(decoded_df) == [
        (at(1), 1, 2, Decimal("4.5"), 9),
        (at(1), None, None, None, None),
    ]
    lines_df = RAW_LINES.decode_records(records_df).select("feed", "line")
    assert_same_rows(lines_df, [("ratings", rating_json.decode()), ("ratings", "{cut")])


def test_parses_kafka_and_jdbc_urls():
    topic = Topic.parse("kafka://one:9092,two:9092/payments?startingOffsets=latest")
    assert topic == Topic(
        "one:9092,two:9092", "payments", {"startingOffsets": "latest"}
    )
    assert DatabaseTable.parse("jdbc:mysql://host/shop#product") == DatabaseTable(
        "jdbc:mysql://host/shop", "product"
    )
    assert (
        Topic.parse("/data/payments") is DatabaseTable.parse("/data/payments") is None
    )
    with pytest.raises(ValueError, match="topic"):
        Topic.parse("kafka://one:9092")
    with pytest.raises(ValueError, match="#table"):
        DatabaseTable.parse("jdbc:mysql://host/shop")


@pytest.fixture
def published(spark, tmp_path, monkeypatch) -> Callable[[], list[list]]:
    """Stub the Kafka connector to serve one payment; return a function listing published records and destinations."""
    arrived_at = at(0)

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"next": 0}

        def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
            return self.readBetweenOffsets(start, {"next": 1}), {"next": 1}

        def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
            return iter(
                [("in", 3, 0, arrived_at, b'{"transaction_id": 5}')][
                    start["next"] : end["next"]
                ]
            )

    class Connector(DataSource, DataSourceWriter):
        def schema(self) -> str:
            return "topic string, partition int, offset bigint, timestamp timestamp, value binary"

        def simpleStreamReader(self, schema) -> Reader:
            if (self.options["subscribe"], self.options["startingOffsets"]) != (
                "in",
                "earliest",
            ):
                raise ValueError(self.options)
            return Reader()

        def writer(self, schema, overwrite: bool) -> DataSourceWriter:
            return self

        def write(self, records: Iterator[Row]) -> WriterCommitMessage:
            destination = [
                self.options["kafka.bootstrap.servers"],
                self.options["topic"],
            ]
            with (tmp_path / f"{uuid.uuid4()}.jsonl").open("w") as file:
                file.writelines(
                    json.dumps([*destination, *record]) + "\n" for record in records
                )
            return WriterCommitMessage()

    spark.dataSource.register(Connector)
    monkeypatch.setattr("eddyline.sources.topics._CONNECTOR", Connector.name())
    return lambda: [
        json.loads(line)
        for file in tmp_path.glob("*.jsonl")
        for line in file.read_text().splitlines()
    ]
