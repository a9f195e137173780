"""Pattern matching over each user's actions, with patterns that operators can update at runtime.

A control message applies to every action that arrives at the same time or later.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from eddyline.functions.fields import json_object, json_string
from eddyline.job import Output
from eddyline.operators.joins import ValidityPeriods, to_validity_periods
from eddyline.operators.ranking import get_last_arrivals
from eddyline.operators.scan import latest, scan
from eddyline.sources.feeds import decode
from eddyline.sources.inputs import ENVELOPE_SCHEMA, USER_BEHAVIOR
from eddyline.sources.tables import AppendTable, KeyedTable
from eddyline.streaming.job import ControlledJob, MicroBatch, State


@dataclass(kw_only=True)
class _ActionPatterns(ControlledJob):
    reads = USER_BEHAVIOR

    def data_stream(self) -> DataFrame:
        return (
            self.source_stream()
            .filter("user_id IS NOT NULL")
            .select("msg_id", "arrived_at", "user_id", "behavior")
        )

    def record(
        self,
        batch: MicroBatch,
        log: AppendTable,
        messages: DataFrame,
        json_keys: Mapping[str, str],
    ) -> DataFrame:
        """Append the JSON messages with a string value for each of ``json_keys`` to ``log`` and return the full log."""
        parsed = json_object(
            col("line"),
            ", ".join(f"{json_key} variant" for json_key in json_keys.values()),
        )
        fields = {
            name: json_string(col(f"parsed.{json_key}"))
            for name, json_key in json_keys.items()
        }
        valid_messages = (
            decode(messages, parsed, fields)
            .filter("accepted")
            .select(*log.schema.names)
        )
        batch.write(log, valid_messages)
        return batch.keep(batch.previous(log).union(valid_messages))

    def result(self) -> DataFrame:
        return self.matches.read()


@dataclass(kw_only=True)
class AdjacentActions(_ActionPatterns):
    """Emit each action that, together with the user's previous action, matches the active two-step pattern."""

    control_topic = "patterns"
    matches = Output(
        AppendTable,
        "msg_id bigint, user_id bigint, first_action string, second_action string",
    )
    patterns = State(
        AppendTable, f"{ENVELOPE_SCHEMA}, first_action string, second_action string"
    )
    last_actions = State(
        KeyedTable,
        f"{ENVELOPE_SCHEMA}, user_id bigint, behavior string",
        keys=["user_id"],
    )

    def apply(self, batch: MicroBatch, events: DataFrame, messages: DataFrame) -> None:
        batch.write(self.last_actions, get_last_arrivals(events, ["user_id"]))
        json_keys = {"first_action": "firstAction", "second_action": "secondAction"}
        periods = batch.keep(
            to_validity_periods(
                self.record(batch, self.patterns, messages, json_keys), []
            )
        )

        actions = events.unionByName(batch.previous_for(self.last_actions, events))
        with_previous = scan(
            actions, ["user_id"], previous=latest("struct(behavior)").before()
        )
        candidates = ValidityPeriods(periods).join(with_previous)
        batch.write(
            self.matches,
            candidates.filter(
                "previous.behavior = first_action AND behavior = second_action"
            ),
        )


@dataclass(kw_only=True)
class ActionPairs(_ActionPatterns):
    """Match each user's pending opening actions to their next closing action, for each named rule."""

    control_topic = "pair_rules"
    matches = Output(
        AppendTable,
        "rule_name string, first_msg_id bigint, second_msg_id bigint, user_id bigint",
    )
    rules = State(
        AppendTable,
        f"{ENVELOPE_SCHEMA}, rule_name string, opens_on string, closes_on string",
    )
    # Opening actions still unmatched at the end of their batch. ``waits`` is set to false if one is matched later.
    waiting = State(
        KeyedTable,
        f"{ENVELOPE_SCHEMA}, user_id bigint, rule_name string, waits boolean",
        keys=["user_id", "rule_name", "msg_id"],
    )

    def apply(self, batch: MicroBatch, events: DataFrame, messages: DataFrame) -> None:
        json_keys = {"rule_name": "name", "opens_on": "first", "closes_on": "second"}
        periods = batch.keep(
            to_validity_periods(
                self.record(batch, self.rules, messages, json_keys), ["rule_name"]
            )
        )

        flags = (
            "behavior = opens_on AS waits",
            "behavior = closes_on AS closes",
            "true AS is_new",
        )
        flagged = (
            ValidityPeriods(periods)
            .join(events)
            .selectExpr("msg_id", "arrived_at", "user_id", "rule_name", *flags)
        )
        new_actions = batch.keep(flagged.filter("waits OR closes"))
        pending = batch.previous_for(
            self.waiting, new_actions.filter("closes").select("user_id", "rule_name")
        ).filter("waits")
        actions = new_actions.union(pending.selectExpr("*", "false", "false"))
        closing_id = latest("if(closes, msg_id, NULL)").before()
        pairs = batch.keep(
            scan(
                actions,
                ["user_id", "rule_name"],
                reverse=True,
                second_msg_id=closing_id,
            ).filter("waits")
        )
        batch.write(
            self.matches,
            pairs.filter("second_msg_id IS NOT NULL").withColumnRenamed(
                "msg_id", "first_msg_id"
            ),
        )
        batch.write(
            self.waiting,
            pairs.withColumn("waits", isnull("second_msg_id")).filter("waits = is_new"),
        )


def cart_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions that complete the two-step pattern active at their arrival time.

    Operators publish a pattern, such as cart followed by logout, and can replace it at any time. The first step is
    the user's previous action, regardless of age, so matches may overlap.
    """
    return AdjacentActions.over(spark, data_dir).run().result()


def pair_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matched pairs of opening and closing actions per user and named rule.

    With a cart-to-buy rule, one purchase matches all of the user's cart actions since their previous purchase. Pending
    actions never expire and persist across rule updates. An action that both closes and opens pairs closes first.
    """
    return ActionPairs.over(spark, data_dir).run().result()
