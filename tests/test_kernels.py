"""Test the vectorised kernels that run inside tasks against loop-based reference implementations."""

from __future__ import annotations

import itertools
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eddyline.kernels.automaton import row_states
from eddyline.kernels.runs import Runs, find_runs, rebatch_by_run

property_test_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

small_ints = st.integers(-6, 6)
optional_bounds = st.none() | st.integers(0, 4)
run_boundary_flags = st.lists(
    st.sampled_from([False] * 7 + [True]), min_size=60, max_size=60
)


def make_int64_table(rows: list[tuple], *names: str) -> pa.Table:
    return pa.table(
        {name: pa.array(column, pa.int64()) for name, column in zip(names, zip(*rows))}
    )


def make_runs_from_flags(flags: list[bool], size: int) -> Runs:
    return find_runs(np.array([True, *flags[: size - 1]]))


def with_cycle_ids(fired: list[bool]) -> list[tuple[bool, int]]:
    return list(zip(fired, itertools.accumulate(fired, initial=0)))


@property_test_settings
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), run_boundary_flags)
def test_composed_transitions_match_sequential_evaluation(symbols, flags):
    transitions = np.array([[1, 2, 0], [0, 0, 2], [2, 1, 1]])
    runs = make_runs_from_flags(flags, len(symbols))
    initial_states = runs.number % 3
    state, expected = 0, []
    for i, symbol in enumerate(symbols):
        expected.append(initial_states[i] if i == runs.start[i] else state)
        state = transitions[symbol][expected[-1]]

    _, actual = row_states(
        pa.table({"symbol": symbols, "_entry": initial_states}),
        runs,
        "symbol",
        transitions,
    )
    assert actual["state"].tolist() == expected


@property_test_settings
@given(st.lists(st.integers(0, 8), max_size=40), st.integers(1, 7))
def test_rebatching_never_splits_a_run(numbers, batch_size):
    keys = [number or None for number in sorted(numbers)]
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    key_batches = [
        table["key"].to_pylist()
        for table in rebatch_by_run(batches, ["key"], rows_per_call=5)
    ]
    assert list(itertools.chain(*key_batches)) == keys
    assert all(
        previous[-1] != current[0]
        for previous, current in itertools.pairwise(key_batches)
    )
