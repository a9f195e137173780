"""Backward extension of session windows. The result depends on the arrival order of a session's earliest rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def join_backwards(
    batches: Iterator[pa.RecordBatch], gap: int
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose ``time`` is at most ``gap`` before the current session start, extending the start to cover them.

    Rows must be sorted by ``session`` and arrival order. Each session's start is initialized to its ``opened`` time.
    The start is the only state tracked for a session, so memory usage does not grow with session size.
    """
    current_session, session_start = None, None
    for batch in batches:
        keep_mask = []
        for session, opened_at, event_time in zip(
            *(batch[name].to_pylist() for name in ("session", "opened", "time"))
        ):
            if session != current_session:
                current_session = session
                session_start = opened_at
            keep_mask.append(event_time >= session_start - gap)
            if keep_mask[-1]:
                session_start = min(session_start, event_time)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
