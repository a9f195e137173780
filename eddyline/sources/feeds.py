"""Decoding of raw lines into typed rows.

A decoder returns one row per line. An ``accepted`` row has the typed fields and a rejected one has the
raw ``line``, so that a job can process valid rows and quarantine malformed ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    size,
    split,
    struct,
    when,
)

from eddyline.functions.fields import FieldParser
from eddyline.kernels.lines import number_lines
from eddyline.sources.files import Folder
from eddyline.sources.inputs import ENVELOPE_SCHEMA

REJECTED_LINES_SCHEMA = f"{ENVELOPE_SCHEMA}, line string"


def select_feed(raw_lines: DataFrame, feed: str) -> DataFrame:
    """Return ``msg_id``, ``arrived_at`` and ``line`` for a single feed."""
    return raw_lines.filter(col("feed") == feed).drop("feed")


def read_text_files(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Read text files as one feed. ``arrived_at`` is the file modification time and ``msg_id`` follows line order."""
    return spark.read.load(location, "text", **options).selectExpr(
        "monotonically_increasing_id() AS msg_id",
        "_metadata.file_modification_time AS arrived_at",
        "value AS line",
    )


def stream_text_files(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Stream text files of any size as they arrive. This is the streaming counterpart of ``read_text_files``."""
    lines = spark.readStream.load(
        Folder(spark, location).as_stream_source(), "text", **options
    )
    # A file block's line count is less than twice its size in bytes, so its IDs never overlap the next block's.
    lines_with_base_id = lines.selectExpr(
        "(xxhash64(_metadata.file_path) >> 1) + 2 * _metadata.file_block_start AS msg_id",
        "_metadata.file_modification_time AS arrived_at",
        "value AS line",
    )
    return lines_with_base_id.mapInArrow(
        number_lines, f"{ENVELOPE_SCHEMA}, line string"
    )


def evaluate_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a generator, which prevents downstream filters from recomputing them."""
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def decode(
    lines: DataFrame,
    parsed: Column,
    fields: Mapping[str, Column],
    accept: Column | None = None,
) -> DataFrame:
    """Add the ``accepted`` flag and ``fields`` to ``lines``.

    Field expressions can reference ``parsed`` as a column of that name. The ``accept`` predicate can also
    reference the fields; by default, a line is accepted if all of its fields are non-null.
    """
    if accept is None:
        accept = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))
    typed_df = evaluate_once(evaluate_once(lines, {"parsed": parsed}), fields)
    flagged_df = typed_df.withColumn("accepted", coalesce(accept, lit(False)))
    return flagged_df.selectExpr(
        "msg_id",
        "arrived_at",
        "accepted",
        "if(accepted, NULL, line) AS line",
        *(f"if(accepted, {name}, NULL) AS {name}" for name in fields),
    )


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the valid rows from a decoder's output."""
    return decoded_df.filter("accepted").drop("accepted", "line")


@dataclass(frozen=True)
class DelimitedFormat:
    """A schema for delimited lines that have exactly the given fields, with no quoting or trimming."""

    fields: Mapping[str, FieldParser]
    separator: str = ","

    def decode(self, lines: DataFrame, text_col: Column | str = "line") -> DataFrame:
        """Add the ``accepted`` flag and the typed fields to ``lines``."""
        tokens = col("parsed")
        size_matches = size(tokens) == len(self.fields)
        fields = {
            name: when(size_matches, parse(tokens[i]))
            for i, (name, parse) in enumerate(self.fields.items())
        }
        return decode(lines, split(text_col, rf"\Q{self.separator}\E"), fields)


def build_ingest_report(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union an ingest job's accepted and rejected outputs into one row per line, with an ``accepted`` flag."""
    value_columns = [name for name in accepted_df.columns if name != "msg_id"]
    return accepted_df.selectExpr(
        "msg_id", "true AS accepted", *value_columns
    ).unionByName(
        rejected_df.selectExpr("*", "false AS accepted"), allowMissingColumns=True
    )
