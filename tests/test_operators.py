"""Test operators against brute-force results on skewed data whose hot key (possibly null) is split into slices."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds

from eddyline.functions.time import SECOND, SlidingWindows
from eddyline.operators.automaton import StateMachine, run_state_machine
from eddyline.operators.cooccurrence import cooccurrence
from eddyline.operators.joins import as_of_join
from eddyline.operators.lists import collect_paged_lists, collect_full_lists
from eddyline.operators.scan import running_max, latest, row_count, scan, total
from eddyline.operators.sessions import sessionize
from eddyline.operators.slicing import SlicePlan
from eddyline.operators.windows import (
    assign_dynamic_windows,
    sliding_distinct,
    sliding_sums,
    sliding_top_k,
    trailing_sums,
)
from tests.support import START, assert_same_rows, at, frame

pytestmark = pytest.mark.usefixtures("sliced")

EVENT_SCHEMA = (
    "msg_id bigint, arrived_at timestamp, key bigint, time bigint, value bigint"
)


class Event(NamedTuple):
    msg_id: int
    arrived_at: datetime
    key: int | None
    time: int
    value: int | None


@pytest.fixture(params=[7, None], ids=["hot key", "hot null"])
def events(request, seed) -> list[Event]:
    """Generate events in arrival order, including tied arrival times, late events and null values."""
    rng = random.Random(seed)
    arrivals = sorted(
        (rng.randrange(60), msg_id) for msg_id in rng.sample(range(-500, 500), 300)
    )
    return [
        Event(
            msg_id,
            at(second),
            request.param if rng.random() < 0.5 else rng.randrange(100, 130),
            second * 3 - rng.choice([0, 0, 1, 2, 40]),
            rng.choice([None, *range(-3, 9)]),
        )
        for second, msg_id in arrivals
    ]


@pytest.fixture
def rows(spark, events) -> DataFrame:
    return frame(spark, sorted(events), EVENT_SCHEMA)


def iter_key_histories(events: list[Event]) -> Iterator[tuple[Event, list[Event]]]:
    """Yield each event with its key's history, up to and including that event."""
    for i, event in enumerate(events):
        yield event, [
            earlier for earlier in events[: i + 1] if earlier.key == event.key
        ]


def get_non_null_values(events: Iterable[Event]) -> list[int]:
    return [event.value for event in events if event.value is not None]


@pytest.mark.parametrize("reverse", [False, True])
def test_scan(rows, events, reverse):
    aggregates = {
        "n": row_count(),
        "sum": total("value"),
        "max": running_max("value"),
        "last": latest("value").before(),
    }
    expected = []
    for event, history in iter_key_histories(events[::-1] if reverse else events):
        values = get_non_null_values(history)
        prior_values = [None, *get_non_null_values(history[:-1])]
        running_sum = sum(values) if values else None
        expected.append(
            (
                event.msg_id,
                len(history),
                running_sum,
                max(values, default=None),
                prior_values[-1],
            )
        )

    assert SlicePlan.sample(rows, ["key"]).cuts
    assert_same_rows(
        scan(rows, ["key"], reverse=reverse, **aggregates).select(
            "msg_id", *aggregates
        ),
        expected,
    )


def test_trailing_sums_include_later_arrivals(rows, events):
    expected = [
        (
            event.msg_id,
            sum(
                other.key == event.key and 0 <= event.time - other.time <= 9
                for other in events
            ),
        )
        for event in events
    ]
    assert_same_rows(
        trailing_sums(rows, ["key"], "time", 9, n="1").select("msg_id", "n"), expected
    )


def test_state_machine(rows, events):
    machine = StateMachine(
        "shut",
        {
            "shut": {"1": "open", "2": "locked"},
            "open": {"3": "shut"},
            "locked": {"4": "shut"},
        },
    )
    states, expected = defaultdict(lambda: "shut"), []
    for event in events:
        state_before = states[event.key]
        next_state = machine.target(state_before, str(event.value))
        states[event.key] = next_state or state_before
        expected.append(
            (event.msg_id, state_before, next_state is not None, states[event.key])
        )

    transitions_df = run_state_machine(
        rows.selectExpr("*", "string(value) AS event"), ["key"], "event", machine
    )
    assert_same_rows(
        transitions_df.select("msg_id", "state_before", "is_valid", "state_after"),
        expected,
    )


def test_sessions(rows, events):
    expected = []
    for event in sorted(events, key=lambda event: (str(event.key), event.time)):
        if (
            expected
            and expected[-1][0] == event.key
            and at(event.time - 3) <= expected[-1][2]
        ):
            key, session_start, _, count = expected.pop()
            expected.append((key, session_start, at(event.time), count + 1))
        else:
            expected.append((event.key, at(event.time), at(event.time), 1))

    events_df = rows.withColumn(
        "time", timestamp_seconds(col("time") + int(START.timestamp()))
    )
    assert_same_rows(sessionize(events_df, ["key"], "time", "1", 3 * SECOND), expected)


def test_collect_full_and_paged_lists(rows, events):
    ids_by_key = {
        event.key: [earlier.msg_id for earlier in history]
        for event, history in iter_key_histories(events)
    }
    pages = [
        (key, i, list(page))
        for key, ids in ids_by_key.items()
        for i, page in enumerate(itertools.batched(ids, 4))
    ]

    items_df = rows.withColumn("item", col("msg_id"))
    assert_same_rows(collect_full_lists(items_df, ["key"], "item"), ids_by_key.items())
    assert_same_rows(collect_paged_lists(items_df, ["key"], "item", 4), pages)


def test_as_of_join(rows, events):
    updates = [
        event for event in events if event.msg_id % 3 == 0 and event.key is not None
    ]
    expected = []
    for event in events:
        matches = [
            update.time
            for update in updates
            if update.key == event.key and update.arrived_at <= event.arrived_at
        ]
        expected.append((event.msg_id, matches[-1] if matches else None))

    actual_df = as_of_join(
        rows.drop("time"), rows.filter("msg_id % 3 = 0"), ["key"], ["time"]
    )
    assert_same_rows(actual_df.select("msg_id", "time"), expected)


def test_sliding_distinct_and_top_k(rows, events):
    counts_by_window = defaultdict(Counter)
    for event in events:
        for window in range(event.time, event.time + event.msg_id % 70 - 1):
            if event.value is not None:
                counts_by_window[window][event.value] += 1
    expected_top_k = [
        (window, value, count, rank)
        for window, counts in counts_by_window.items()
        for rank, (value, count) in enumerate(
            sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:3]
        )
    ]

    spans_df = rows.selectExpr(
        "time AS first", "time + pmod(msg_id, 70) - 2 AS last", "value", "1L AS weight"
    )
    assert_same_rows(
        sliding_distinct(spans_df, "value"),
        [(window, len(counts)) for window, counts in counts_by_window.items()],
    )
    assert_same_rows(
        sliding_top_k(spans_df.dropna(), "value", "weight", 3), expected_top_k
    )


@pytest.mark.parametrize(("size", "slide"), [(7, 3), (2, 5)])
def test_sliding_sums_when_size_is_not_a_multiple_of_slide(spark, size, slide):
    seconds = range(0, 30, 2)
    counts_by_start = Counter(
        start
        for time in seconds
        for start in range(-15, 30, slide)
        if start <= time < start + size
    )
    events_df = frame(spark, [(at(second),) for second in seconds], "time timestamp")
    actual_df = sliding_sums(
        events_df, [], "time", SlidingWindows(size * SECOND, slide * SECOND), n="1"
    )
    assert_same_rows(
        actual_df,
        [
            (at(start), at(start + size), count)
            for start, count in counts_by_start.items()
        ],
    )


def test_dynamic_windows_apply_and_validate_offset(spark):
    events_df = frame(
        spark, [(at(1), 0), (at(1), 2_000_000)], "time timestamp, size bigint"
    )
    default_windows = SlidingWindows(10 * SECOND, 5 * SECOND)
    actual_df = assign_dynamic_windows(
        events_df, "time", col("size"), lit(0), default_windows, offset=2 * SECOND
    )
    assert_same_rows(actual_df.drop("time"), [(0, at(-8), at(2)), (0, at(-3), at(7))])
    with pytest.raises(ValueError, match="offset"):
        assign_dynamic_windows(
            events_df, "time", col("size"), lit(0), default_windows, offset=-5 * SECOND
        )


def test_cooccurrence_counts_all_pairs_when_basket_is_chunked(spark, seed):
    rng = random.Random(seed)
    baskets = [
        range(40),
        *(sorted(rng.sample(range(45), rng.randint(1, 9))) for _ in range(30)),
    ]
    item_counts = Counter(itertools.chain(*baskets))
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )

    items_df = frame(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )
    actual_df = cooccurrence(items_df, "basket", "item", items_per_chunk=6).select(
        "low.*", "high.*", "shared"
    )
    assert_same_rows(
        actual_df,
        [
            (low, item_counts[low], high, item_counts[high], count)
            for (low, high), count in pair_counts.items()
        ],
    )
