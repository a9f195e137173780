"""Invariants over a query's ``result`` and its input tables that hold for any input, written in DuckDB SQL.

They are defined independently of the reference SQL, so they also catch bugs shared by a query and its reference.
"""

from __future__ import annotations


def sum_equals_row_count(
    column: str, relation: str, multiplier: int = 1, where: str = "true"
) -> str:
    """Build a SQL check that ``column`` sums to ``multiplier`` times the row count of ``relation``."""
    return f"(SELECT sum({column}) FROM result WHERE {where}) = {multiplier} * (SELECT count(*) FROM {relation})"


def holds_for_all_rows(condition: str, relation: str = "result") -> str:
    """Build a SQL check that no row violates ``condition`` and at least one meets it. Window functions are allowed."""
    return (
        f"(SELECT bool_and(holds) FROM (SELECT {condition} AS holds FROM {relation}))"
    )


def is_non_decreasing(column: str, order_by: str, relation: str = "result") -> str:
    """Build a SQL check that ``column`` never decreases when sorted by ``order_by``."""
    return holds_for_all_rows(
        f"{column} >= lag({column}, 1, {column}) OVER (ORDER BY {order_by})", relation
    )


_TIMED_EVENTS = (
    "sequenced_events WHERE event_key IS NOT NULL AND event_time IS NOT NULL"
)
_WITH_BEHAVIOR = (
    "result JOIN (SELECT msg_id, arrived_at FROM user_behavior) USING (msg_id)"
)
