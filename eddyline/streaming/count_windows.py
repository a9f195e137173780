"""Count-based windows that span micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from eddyline.operators.ranking import top_k
from eddyline.operators.scan import scan, total
from eddyline.operators.windows import assign_count_windows
from eddyline.sources.tables import KeyedTable
from eddyline.streaming.job import MicroBatch, State


def declare_recent_events(key: str, key_type: str) -> State[KeyedTable]:
    """Declare the state table in which ``sum_count_windows`` stores each key's latest events."""
    return State(
        KeyedTable,
        f"{key} {key_type}, recent array<struct<event_number: bigint, value: bigint>>",
        keys=[key],
    )


def sum_count_windows(
    batch: MicroBatch, events: DataFrame, state: KeyedTable, size: int, slide: int
) -> DataFrame:
    """On every ``slide``-th event of a key, sum the ``value`` of its last ``size`` events.

    Returns the key, the closing event's ``event_number`` and ``msg_id``, and the ``total``.
    """
    keys = state.keys
    previous_state = batch.previous_for(state, events)
    previous_counts = previous_state.selectExpr(
        *keys, "array_max(recent).event_number AS weight"
    )
    weighted_events = events.selectExpr("*", "1L AS weight").unionByName(
        previous_counts, allowMissingColumns=True
    )
    numbered_events = scan(weighted_events, keys, event_number=total("weight")).filter(
        "msg_id IS NOT NULL"
    )
    buffered_events = previous_state.selectExpr(
        *keys, "NULL AS msg_id", "inline(recent)"
    )
    all_events = batch.keep(
        numbered_events.select(*buffered_events.columns).union(buffered_events)
    )

    latest_by_key = top_k(all_events, keys, ["event_number DESC"], size).groupBy(*keys)
    batch.write(
        state,
        latest_by_key.agg(
            collect_list(struct("event_number", "value")).alias("recent")
        ),
    )
    windows = assign_count_windows(all_events, size, slide).groupBy(
        *keys, col("closing_number").alias("event_number")
    )
    return windows.agg(
        expr("max(if(event_number = closing_number, msg_id, NULL)) AS msg_id"),
        F.sum("value").alias("total"),
    ).filter("msg_id IS NOT NULL")
