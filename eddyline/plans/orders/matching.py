"""Matching of each user's orders to subsequent payments in processing time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eddyline.functions.time import SECOND, shift_time
from eddyline.job import Output
from eddyline.operators.joins import interval_join
from eddyline.operators.scan import latest, scan
from eddyline.sources.inputs import ENVELOPE_SCHEMA, ORDER_EVENTS
from eddyline.sources.tables import AppendTable, SnapshotTable
from eddyline.streaming.job import MicroBatch, State
from eddyline.streaming.watermark import ClockedJob, reached

CONTIGUITY_MODES = ("any", "first", "next")

_UNPAID_ORDER_SCHEMA = (
    "msg_id bigint, user_id bigint, order_id bigint, expired_at timestamp"
)
_PAYMENT_EXPRS = (
    "msg_id AS pay_msg_id",
    "order_id AS paid_order_id",
    "arrived_at AS paid_at",
    "is_new AS newly_paid",
)


def match_payments(
    events: DataFrame, join_keys: Sequence[str], within: timedelta, contiguity: str
) -> DataFrame:
    """Match orders on ``join_keys`` to payments that arrive less than ``within`` after them.

    With contiguity ``any`` every such payment matches, with ``first`` only the first one, and with ``next``
    only a payment that immediately follows the order among that key's events.
    """
    if contiguity == "any":
        payments = events.filter("behave = 'pay'").selectExpr(
            *join_keys, *_PAYMENT_EXPRS
        )
        pairs = interval_join(
            events.filter("behave = 'order'"),
            payments,
            join_keys,
            "arrived_at",
            "paid_at",
            within,
        )
        pairs = pairs.filter("paid_at > arrived_at OR pay_msg_id > msg_id")
    else:
        next_event_expr = (
            f"struct({', '.join(_PAYMENT_EXPRS)}, behave AS follower_behave)"
        )
        if contiguity == "first":
            next_event_expr = f"if(behave = 'pay', {next_event_expr}, NULL)"
        with_next_event = scan(
            events, join_keys, reverse=True, follower=latest(next_event_expr).before()
        )
        pairs = with_next_event.select("*", "follower.*").filter(
            "behave = 'order' AND follower_behave = 'pay'"
        )
    return pairs.filter(col("paid_at") < shift_time("arrived_at", within)).selectExpr(
        "msg_id AS order_msg_id",
        "pay_msg_id",
        "user_id",
        "paid_order_id",
        "paid_at",
        "newly_paid",
    )


@dataclass(kw_only=True)
class PaymentMatcher(ClockedJob):
    """Write the payments that match an order before its deadline, and the orders that time out unpaid.

    An order stays in ``waiting`` until an event from any user advances processing time past its deadline.
    Any payment by the same user matches, unless ``same_order`` also requires the same ``order_id``.
    """

    reads = ORDER_EVENTS
    matches = Output(
        AppendTable,
        "order_msg_id bigint, pay_msg_id bigint, user_id bigint, paid_order_id bigint, paid_at timestamp",
    )
    timeouts = Output(AppendTable, _UNPAID_ORDER_SCHEMA)
    waiting = Output(SnapshotTable, _UNPAID_ORDER_SCHEMA)
    recent = State(
        SnapshotTable,
        f"{ENVELOPE_SCHEMA}, user_id bigint, order_id bigint, behave string",
    )

    contiguity: str = "any"
    within: timedelta = 3 * SECOND
    same_order: bool = False

    def __post_init__(self) -> None:
        if self.contiguity not in CONTIGUITY_MODES:
            raise ValueError(f"contiguity must be one of {', '.join(CONTIGUITY_MODES)}")

    @property
    def keys(self) -> list[str]:
        """The join keys used to match orders to payments."""
        return ["user_id", "order_id"] if self.same_order else ["user_id"]

    def stream(self) -> DataFrame:
        return (
            self.source_stream()
            .dropna(subset=self.keys)
            .select(*self.recent.schema.names)
        )

    def process(self, batch: MicroBatch) -> None:
        new_events = batch.rows
        events = new_events.selectExpr("*", "true AS is_new").union(
            batch.previous(self.recent).selectExpr("*", "false")
        )
        deadline = shift_time("arrived_at", self.within)
        has_expired = reached(
            self.advance(batch, new_events, "arrived_at").after, deadline
        )
        batch.write(self.recent, events.filter(~has_expired))

        matches = batch.keep(
            match_payments(events, self.keys, self.within, self.contiguity)
        )
        batch.write(self.matches, matches.filter("newly_paid"))
        orders = events.filter("behave = 'order'").withColumn("expired_at", deadline)
        unpaid = orders.join(
            matches.selectExpr("order_msg_id AS msg_id"), "msg_id", "left_anti"
        )
        batch.write(self.timeouts, unpaid.filter(has_expired))
        batch.write(self.waiting, unpaid.filter(~has_expired))

    def result(self) -> DataFrame:
        return self.matches.read()

    def unpaid(self) -> DataFrame:
        """Return the timed-out orders, plus the pending orders that will time out if no more events arrive."""
        return self.timeouts.read().union(self.waiting.read())


def order_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to every payment by the same user that follows within 3 seconds.

    Matching uses arrival time, and the 3-second bound is exclusive. Order ids are not compared, so a payment may match
    several orders.
    """
    return PaymentMatcher.over(spark, data_dir, contiguity="any").run().result()


def order_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to the user's first subsequent payment, if it arrives within 3 seconds.

    Other events may occur in between, and several orders may match the same payment.
    """
    return (
        PaymentMatcher.over(spark, data_dir, contiguity="first")
        .run()
        .result()
        .drop("paid_order_id")
    )


def order_next_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to the user's next event, if it is a payment that arrives within 3 seconds.

    This detects uninterrupted checkouts: any event in between, even a blank one, prevents the match.
    """
    return (
        PaymentMatcher.over(spark, data_dir, contiguity="next")
        .run()
        .result()
        .drop("paid_order_id")
    )


def unpaid_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with no subsequent payment by the same user within 3 seconds.

    These orders need a payment reminder. Orders still pending at the end of the input are included.
    """
    return PaymentMatcher.over(spark, data_dir, contiguity="first").run().unpaid()
