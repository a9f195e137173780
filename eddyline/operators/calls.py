"""Enrich rows from external services and deliver rows to them. Each task makes its own calls."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from eddyline.kernels.calls import Receiver, Retry, deliver_groups, look_up_batches
from eddyline.session import shuffle_width
from eddyline.sources.formats import JSON_LINES

DELIVERIES_SCHEMA = "delivery_id string, group_size int, receipt string"


def enrich(
    df: DataFrame,
    key: str,
    lookup: Callable[[Any], Any],
    answer: str = "answer string",
    *,
    capacity: int = 20,
    timeout: timedelta = timedelta(seconds=10),
    ordered: bool = True,
) -> DataFrame:
    """Add a column with the result of calling ``lookup``, a sync or ``async`` function, on each row's ``key``.

    Each task makes up to ``capacity`` concurrent calls. It emits rows in input order if ``ordered`` is true, and in
    completion order otherwise. A call that fails or exceeds ``timeout`` fails the task.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    (result_field,) = StructType.fromDDL(answer)
    enrich_batches = partial(
        look_up_batches,
        key=key,
        lookup=lookup,
        answer=pa.field(result_field.name, to_arrow_type(result_field.dataType)),
        capacity=capacity,
        timeout=timeout.total_seconds(),
        ordered=ordered,
    )
    return df.mapInArrow(enrich_batches, StructType([*df.schema, result_field]))


def deliver(
    df: DataFrame, receiver: Receiver, group_size: int = 100, retry: Retry = Retry()
) -> DataFrame:
    """Send the rows of ``df`` to ``receiver`` in batches of JSON messages, and return one row per accepted batch.

    Sending is lazy and happens when the result is computed. A retried task builds the same batches with the
    same ids, so the receiver can deduplicate deliveries.
    """
    if group_size < 1:
        raise ValueError("group_size must be at least 1")
    messages_df = df.select(to_json(struct("*"), JSON_LINES.options).alias("message"))
    sorted_df = messages_df.repartition(
        shuffle_width(df.sparkSession), "message"
    ).sortWithinPartitions("message")
    send = partial(
        deliver_groups, receiver=receiver, group_size=group_size, retry=retry
    )
    return sorted_df.mapInArrow(send, DELIVERIES_SCHEMA)
