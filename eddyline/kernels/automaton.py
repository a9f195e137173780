"""State machine evaluation by composing transitions, so a slice can be processed without knowing its initial state."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eddyline.kernels.runs import Runs, values


def _compose_transitions(moves: np.ndarray, runs: Runs) -> np.ndarray:
    """Prefix-scan per-row transitions in place, mapping each initial state of a run to the state after each row."""
    offset_in_run = np.arange(len(moves)) - runs.start
    stride = 1
    while len(indices := np.flatnonzero(offset_in_run >= stride)):
        moves[indices] = np.take_along_axis(
            moves[indices], moves[indices - stride], axis=1
        )
        stride *= 2
    return moves


def _compute_prior_states(
    moves: np.ndarray, runs: Runs, initial_states: np.ndarray
) -> np.ndarray:
    prior_states = _compose_transitions(moves, runs)[
        np.arange(len(moves)) - 1, initial_states
    ]
    prior_states[runs.firsts] = initial_states[runs.firsts]
    return prior_states


def slice_moves(
    table: pa.Table, runs: Runs, symbol: str, moves: np.ndarray
) -> tuple[np.ndarray, dict]:
    """Compute each slice's final state for every possible initial state."""
    last_indices = runs.end[runs.firsts] - 1
    slice_transitions = _compose_transitions(moves[values(table, symbol)], runs)[
        last_indices
    ]
    return last_indices, {
        "_moves": pa.array(slice_transitions.tolist(), pa.list_(pa.int32()))
    }


def slice_entries(table: pa.Table, runs: Runs) -> tuple[None, dict]:
    """Compute the initial state of each slice within a key."""
    moves = np.array(table["_moves"].to_pylist(), dtype=np.int32)
    return None, {
        "_entry": _compute_prior_states(
            moves, runs, np.zeros(len(table), dtype=np.int32)
        )
    }


def row_states(
    table: pa.Table, runs: Runs, symbol: str, moves: np.ndarray
) -> tuple[None, dict]:
    """Compute the state before each row's transition is applied."""
    return None, {
        "state": _compute_prior_states(
            moves[values(table, symbol)], runs, values(table, "_entry")
        )
    }
