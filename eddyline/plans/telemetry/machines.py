"""Decoding and protocol validation for binary machine events.

A record is two little-endian signed 32-bit integers: the source address followed by the event type code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    when,
)

from eddyline.functions.binary import dotted_address, read_int32, write_int32
from eddyline.job import BatchJob, Output, Work
from eddyline.operators.automaton import StateMachine, run_state_machine
from eddyline.operators.ranking import get_last_arrivals
from eddyline.sources.feeds import decode, build_ingest_report
from eddyline.sources.formats import CSV_LINES
from eddyline.sources.inputs import ENVELOPE_SCHEMA, MACHINE_EVENTS
from eddyline.sources.tables import AppendTable, KeyedTable, SnapshotTable
from eddyline.streaming.job import MicroBatch, State, StreamJob

# Event types indexed by type code, and the protocol's valid state transitions.
EVENT_TYPES = ["a", "b", "c", "d", "e", "f", "g"]
PROTOCOL = StateMachine(
    initial="Initial",
    transitions={
        "Initial": {"a": "W", "c": "X"},
        "W": {"b": "Y"},
        "X": {"b": "Y", "d": "Z"},
        "Y": {"e": "Z"},
        "Z": {"g": "Initial"},
    },
)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode ``source_address`` and ``event_type`` for ``accepted`` records, and keep ``raw_bytes`` for the rest."""
    integers = when(
        length("line") == 8, array(read_int32("line", 0), read_int32("line", 4))
    )
    fields = {
        "source_address": col("parsed")[0],
        "event_type": get(lit(EVENT_TYPES), col("parsed")[1]),
    }
    decoded = decode(records.withColumnRenamed("raw_bytes", "line"), integers, fields)
    return decoded.withColumnRenamed("line", "raw_bytes")


def encode_record(source_address: Column, event_type: Column) -> Column:
    """Encode an event as an 8-byte record."""
    return concat(
        write_int32(source_address),
        write_int32(array_position(lit(EVENT_TYPES), event_type) - 1),
    )


@dataclass(kw_only=True)
class MachineEventDecoder(BatchJob):
    """Decode machine records into an events table, and quarantine malformed records with their raw bytes."""

    reads = MACHINE_EVENTS
    events = Output(
        SnapshotTable, f"{ENVELOPE_SCHEMA}, source_address int, event_type string"
    )
    rejected = Output(SnapshotTable, MACHINE_EVENTS.schema)

    def process(self, context: Work) -> None:
        decoded = context.keep(decode_records(self.read_source()))
        context.write(self.events, decoded.filter("accepted"))
        context.write(self.rejected, decoded.filter("NOT accepted"))

    def result(self) -> DataFrame:
        address = col("source_address")
        event_type = col("event_type")
        accepted_events = self.events.read().select(
            "msg_id",
            address,
            dotted_address(address).alias("address"),
            event_type,
            encode_record(address, event_type).alias("encoded"),
        )
        return build_ingest_report(
            accepted_events, self.rejected.read().select("msg_id")
        )


@dataclass(kw_only=True)
class ProtocolMonitor(StreamJob):
    """Validate each machine's events against ``protocol``, and write each invalid transition as a CSV line."""

    reads = MACHINE_EVENTS
    has_costly_stream = True
    alerts = Output(
        AppendTable,
        "msg_id bigint, address string, machine_state string, event_type string",
        file_format=CSV_LINES,
    )
    states = State(
        KeyedTable, "source_address int, state string", keys=["source_address"]
    )

    protocol: StateMachine = PROTOCOL

    def stream(self) -> DataFrame:
        return (
            decode_records(self.source_stream())
            .filter("accepted")
            .drop("accepted", "raw_bytes")
        )

    def process(self, batch: MicroBatch) -> None:
        events = batch.rows
        machine_key = ["source_address"]
        previous_states = batch.previous_for(self.states, events)
        transitions = batch.keep(
            run_state_machine(
                events, machine_key, "event_type", self.protocol, previous_states
            )
        )
        invalid_transitions = transitions.filter("NOT is_valid").withColumnRenamed(
            "state_before", "machine_state"
        )
        batch.write(
            self.alerts,
            invalid_transitions.withColumn(
                "address", dotted_address(col("source_address"))
            ),
        )
        batch.write(
            self.states,
            get_last_arrivals(transitions, machine_key).withColumnRenamed(
                "state_after", "state"
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def machine_event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every machine record, decoded and re-encoded if it is well-formed.

    Matching bytes after the round trip show that decoding is lossless. Records with the wrong length or an unknown
    event type are quarantined.
    """
    return MachineEventDecoder.over(spark, data_dir).run().result()


def state_machine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that were invalid for their machine's state at the time.

    ``PROTOCOL`` defines the valid transitions. Invalid events leave the state unchanged; malformed records are skipped.
    """
    return ProtocolMonitor.over(spark, data_dir).run().result()
