"""Kafka topics as sources and sinks. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = "key string, value string"

_CONNECTOR = "kafka"
_MAX_PARTITIONS_PER_TOPIC = 2**16


@dataclass(frozen=True)
class Topic:
    """A topic named like ``kafka://host:9092/payments?startingOffsets=latest``.

    Query parameters are passed to Spark's connector as options.
    """

    servers: str
    name: str
    options: dict[str, str]

    @classmethod
    def parse(cls, location: str) -> Topic | None:
        """Parse ``location`` into a topic, or return None if it is not a Kafka URL."""
        if not location.startswith("kafka://"):
            return None
        url = urlsplit(location)
        if not url.netloc or not url.path.strip("/"):
            raise ValueError(f"expected kafka://servers/topic, got {location}")
        return cls(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's records, by default from the earliest offsets. Checkpointed offsets take precedence."""
        defaults = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return (
            spark.readStream.format(_CONNECTOR)
            .options(**{**defaults, **self.options})
            .load()
        )

    def publish(self, records: DataFrame) -> None:
        """Publish rows of ``key`` and ``value``. A retry may produce duplicate records with the same key."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format(_CONNECTOR).mode("append").options(**options).save()


def parse_optional_topic(location: str | None) -> Topic | None:
    """Parse an optional Kafka URL. Return None if it is unset, and raise ValueError if it is invalid."""
    if location and not Topic.parse(location):
        raise ValueError("topic must look like kafka://servers/name")
    return Topic.parse(location or "")


def with_envelope(records: DataFrame) -> DataFrame:
    """Derive the ``msg_id`` and ``arrived_at`` columns that define the arrival order of Kafka records."""
    return records.selectExpr(
        f"offset * {_MAX_PARTITIONS_PER_TOPIC} + partition AS msg_id",
        "timestamp AS arrived_at",
        "topic",
        "value",
    )
