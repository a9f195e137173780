"""Temporary views over the inputs and decoded feeds, for batch or streaming Spark SQL queries."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from eddyline.functions.time import format_interval
from eddyline.plans.fraud.rules import decode_rules, rule_lines
from eddyline.plans.fraud.transactions import TRANSACTION_LINES, decode_transactions
from eddyline.plans.learning.flowers import FLOWER_LINE_FORMAT
from eddyline.plans.orders.documents import decode_addresses, decode_orders
from eddyline.plans.shop.ratings import CELL_LINES, RATING_LINES
from eddyline.plans.telemetry.cars import decode_readings
from eddyline.plans.telemetry.machines import decode_records
from eddyline.plans.traffic.visitors import decode_page_events
from eddyline.plans.words.events import WORD_EVENTS
from eddyline.sources.feeds import accepted, select_feed
from eddyline.sources.files import Folder
from eddyline.sources.inputs import (
    CONTROL_MESSAGES,
    INPUTS,
    MACHINE_EVENTS,
    RAW_LINES,
    Input,
)

FEED_DECODERS = {
    "addresses": decode_addresses,
    "cars": decode_readings,
    "flowers": FLOWER_LINE_FORMAT.decode,
    "order_docs": decode_orders,
    "page_events": decode_page_events,
    "rating_cells": CELL_LINES.decode,
    "rating_csv": RATING_LINES.decode,
    "transaction_csv": TRANSACTION_LINES.decode,
    "transactions": decode_transactions,
    "word_events": WORD_EVENTS.decode,
}


def register_views(
    spark: SparkSession,
    data_dir: str,
    *,
    streaming: bool = False,
    watermarks: Mapping[str, timedelta] | None = None,
) -> list[str]:
    """Register a temporary view for each input in ``data_dir`` and for the valid rows of each raw feed.

    If ``streaming`` is set, stream inputs are read as streaming DataFrames. ``watermarks`` maps qualified timestamp
    columns, such as ``user_behavior.ts``, to watermark delays. Returns the view names.
    """
    folder, views = Folder(spark, data_dir), {}
    for table in INPUTS:
        if folder.has(f"{table.name}.parquet"):
            read = table.stream if streaming and table.is_stream else table.read
            views.update(_build_views(table, read(spark, table.path(data_dir))))
    for qualified_col, delay in (watermarks or {}).items():
        name, _, column = qualified_col.partition(".")
        if name not in views:
            raise ValueError(
                f"cannot set a watermark on {qualified_col}: the views are {', '.join(views)}"
            )
        views[name] = views[name].withWatermark(column, format_interval(delay))
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def _build_views(table: Input, df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    yield table.name, df
    if table is RAW_LINES:
        yield from (
            (feed, accepted(decode(select_feed(df, feed))))
            for feed, decode in FEED_DECODERS.items()
        )
    elif table is CONTROL_MESSAGES:
        yield "rules", accepted(decode_rules(rule_lines(df)))
    elif table is MACHINE_EVENTS:
        yield "machine_steps", accepted(decode_records(df)).drop("raw_bytes")
