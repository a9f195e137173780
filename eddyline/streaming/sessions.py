"""Sessionization across micro-batches.

A job upserts panes whose duration equals the session gap. Panes are merged into sessions at read time, so an
arbitrarily late row can still merge two sessions.
"""

from __future__ import annotations

from datetime import timedelta

from eddyline.job import Output
from eddyline.operators.sessions import combine_intervals, aggregate_session_panes
from eddyline.sources.tables import KeyedTable
from eddyline.streaming.job import MicroBatch


def declare_pane_table(key: str) -> Output[KeyedTable]:
    """Declare the pane table for an integer key. ``merge_panes`` turns its rows into sessions."""
    schema = f"{key} bigint, pane bigint, first_time timestamp, last_time timestamp, total bigint"
    return Output(KeyedTable, schema, keys=[key, "pane"])


def add_to_panes(
    batch: MicroBatch,
    pane_table: KeyedTable,
    time_col: str,
    value_expr: str,
    gap: timedelta,
) -> None:
    """Upsert the batch's panes, extending their time bounds and adding the SQL ``value_expr`` to their totals."""
    updates_df = aggregate_session_panes(
        batch.rows, pane_table.keys[:-1], time_col, value_expr, gap
    )
    batch.write(
        pane_table,
        combine_intervals(
            updates_df.union(batch.previous_for(pane_table, updates_df)),
            pane_table.keys,
        ),
    )
