"""A finite state machine per key, evaluated in parallel even within a single key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, coalesce, col, lit

from eddyline.kernels.automaton import row_states, slice_entries, slice_moves
from eddyline.operators.slicing import SLICE_COLUMN, SlicePlan, map_keys, map_runs


@dataclass(frozen=True)
class StateMachine:
    """A mapping from each state and valid event to the next state. Invalid events leave the state unchanged."""

    initial: str
    transitions: Mapping[str, Mapping[str, str]]

    @property
    def states(self) -> list[str]:
        """All states, starting with the initial state."""
        targets = (
            target
            for outgoing in self.transitions.values()
            for target in outgoing.values()
        )
        return list(dict.fromkeys([self.initial, *self.transitions, *targets]))

    @property
    def events(self) -> list[str]:
        """All events that are valid in at least one state."""
        return sorted(
            {event for outgoing in self.transitions.values() for event in outgoing}
        )

    def target(self, state: str, event: str) -> str | None:
        """Return the next state, or None if the transition is invalid."""
        return self.transitions.get(state, {}).get(event)


def run_state_machine(
    df: DataFrame,
    keys: Sequence[str],
    event_col: str,
    machine: StateMachine,
    resume_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``machine`` over each key's ``event_col`` values in arrival order.

    Adds ``state_before``, ``is_valid`` and ``state_after``. ``resume_from`` holds the keys and starting ``state``
    of machines that do not start in the initial state.
    """
    states, events = machine.states, machine.events
    # Symbol 0 is an unknown event. The known events come next, followed by symbols that restore a saved state.
    moves = np.array(
        [
            range(len(states)),
            *(
                [
                    states.index(machine.target(state, event) or state)
                    for state in states
                ]
                for event in events
            ),
            *([state_index] * len(states) for state_index in range(len(states))),
        ],
        dtype=np.int32,
    )
    symbols_df = df.withColumn("_symbol", _position(events, event_col))
    if resume_from is not None:
        resume_symbols_df = resume_from.select(
            *keys, (_position(states, "state") + len(events)).alias("_symbol")
        )
        symbols_df = symbols_df.unionByName(resume_symbols_df, allowMissingColumns=True)

    prior_state_df = _with_prior_state(symbols_df, keys, moves).filter(
        col("_symbol") <= len(events)
    )
    validity = [
        [machine.target(state, event) is not None for state in states]
        for event in (None, *events)
    ]
    symbol, state = col("_symbol"), col("state")
    return prior_state_df.select(
        *df.columns,
        lit(states)[state].alias("state_before"),
        lit(validity)[symbol][state].alias("is_valid"),
        lit(states)[lit(moves[: len(events) + 1].tolist())[symbol][state]].alias(
            "state_after"
        ),
    )


def _position(names: list[str], column: str) -> Column:
    return coalesce(array_position(lit(names), col(column)), lit(0)).cast("int")


def _with_prior_state(
    symbols_df: DataFrame, keys: Sequence[str], moves: np.ndarray
) -> DataFrame:
    """Add ``state``, the index of the state before each row. Each slice starts in the previous slice's final state."""
    slice_plan = SlicePlan.sample(symbols_df, keys, for_kernel=True)
    partitioned_df = slice_plan.distribute(symbols_df)
    if slice_plan.cuts:
        hot_df = slice_plan.distribute(
            symbols_df.filter(slice_plan.is_hot).select(
                *keys, *slice_plan.order, "_symbol"
            )
        )
        summarise = partial(slice_moves, symbol="_symbol", moves=moves)
        slices_df = map_runs(
            hot_df,
            slice_plan.run,
            slice_plan.order,
            summarise,
            [*keys, SLICE_COLUMN],
            "_moves array<int>",
        )
        entry_states_df = map_keys(
            slices_df,
            keys,
            [SLICE_COLUMN],
            slice_entries,
            [*keys, SLICE_COLUMN],
            "_entry int",
        )
        partitioned_df = slice_plan.attach(partitioned_df, entry_states_df)
    else:
        partitioned_df = partitioned_df.withColumn("_entry", lit(0))
    compute_states = partial(row_states, symbol="_symbol", moves=moves)
    return map_runs(
        partitioned_df,
        slice_plan.run,
        slice_plan.order,
        compute_states,
        symbols_df.columns,
        "state int",
    )
