"""Screen decoded payments against static rules: built-in rules, backtests and rolling statistics."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, posexplode

from eddyline.functions.time import DAY, MILLISECOND
from eddyline.job import BatchJob, Output, Work
from eddyline.operators.lookback import reaching_back
from eddyline.operators.ranking import get_first_arrivals
from eddyline.plans.fraud.detection import AlertingJob
from eddyline.plans.fraud.evaluation import RuleSet, always_active, window_statistics
from eddyline.plans.fraud.rules import decode_rules, load_versions
from eddyline.plans.fraud.transactions import valid_payments
from eddyline.session import materialize
from eddyline.sources.inputs import CONTROL_MESSAGES, PAYMENTS
from eddyline.sources.tables import SnapshotTable
from eddyline.streaming.job import MicroBatch

# Built-in rules in the compact format: id, state, grouping keys, field, aggregate, operator, threshold, window minutes.
MONTHLY_SUM_BETWEEN_ACCOUNTS = (
    "1,(active),(payeeId&beneficiaryId),(paymentAmount),(sum),(>),(20000000),43200"
)
LOW_DAILY_VOLUME = "2,(active),(paymentType),(COUNT),(sum),(<),(300),1440"
DAILY_SUM_TO_BENEFICIARY = (
    "3,(active),(beneficiaryId),(paymentAmount),(sum),(>=),(10000000),1440"
)
DAILY_COUNT_WITH_RESET = (
    "4,(active),(paymentType),(COUNT_WITH_RESET),(sum),(>=),(100),1440"
)


@dataclass(kw_only=True)
class PaymentScreening(AlertingJob):
    """Raise alerts on the payment stream using static ``rules``, each given as JSON or in the compact format."""

    reads = PAYMENTS

    rules: tuple[str, ...] = (
        MONTHLY_SUM_BETWEEN_ACCOUNTS,
        DAILY_SUM_TO_BENEFICIARY,
        DAILY_COUNT_WITH_RESET,
    )
    _periods: DataFrame = field(init=False, repr=False)

    def prepare(self) -> None:
        """Parse the rules and validate that each is well-formed, active and has a unique ID."""
        raw_rules_df = self.spark.range(1, numPartitions=1).select(
            posexplode(lit(list(self.rules)))
        )
        parsed_rules = decode_rules(
            raw_rules_df.selectExpr(
                "pos AS msg_id", "now() AS arrived_at", "col AS line"
            )
        ).toArrow()
        if invalid_rules := [
            self.rules[row["msg_id"]]
            for row in parsed_rules.to_pylist()
            if row["rule_state"] != "ACTIVE"
        ]:
            raise ValueError(f"not well-formed active rules: {invalid_rules}")
        if len(parsed_rules["rule_id"].unique()) < len(self.rules):
            raise ValueError("each rule needs an id of its own")
        self._periods = always_active(self.spark.createDataFrame(parsed_rules))

    def stream(self) -> DataFrame:
        return valid_payments(self.source_stream())

    def process(self, batch: MicroBatch) -> None:
        transactions_future = batch.meanwhile(self.admit, batch, batch.rows)
        rule_set = RuleSet(self._periods, batch.keep)
        self.raise_alerts(batch, transactions_future.result(), rule_set)


@dataclass(kw_only=True)
class RuleBacktest(BatchJob):
    """Backtest the current rules from the ``control`` log against all historical payments.

    Reports the number of evaluated transactions, alerts and distinct alerted keys for each rule.
    """

    reads = PAYMENTS
    also_reads = {"control": CONTROL_MESSAGES}
    report = Output(
        SnapshotTable,
        "rule_id bigint, evaluated bigint, alerts bigint, alerted_keys bigint",
    )

    control: str

    def process(self, ctx: Work) -> None:
        transactions_future = ctx.meanwhile(
            ctx.keep,
            get_first_arrivals(valid_payments(self.read_source()), ["transaction_id"]),
        )
        rules_df = load_versions(self.read_other("control"), ctx.keep).filter(
            "valid_to IS NULL"
        )
        rule_set = RuleSet(always_active(rules_df), ctx.keep)
        transactions_df = transactions_future.result()
        alerts_df = rule_set.alerts(rule_set.entries(transactions_df)).select(
            "rule_id", "rule_key"
        )
        by_rule = alerts_df.unionByName(
            rules_df.select("rule_id"), allowMissingColumns=True
        ).groupBy("rule_id")
        report_df = by_rule.agg(
            count("rule_key").alias("alerts"),
            count_distinct("rule_key").alias("alerted_keys"),
        )
        ctx.write(
            self.report, report_df.withColumn("evaluated", lit(transactions_df.count()))
        )

    def result(self) -> DataFrame:
        return self.report.read()


def rolling_payee_statistics(
    payments_df: DataFrame, window: timedelta = DAY
) -> DataFrame:
    """Compute payee statistics over the trailing ``window`` for each transaction, as rule evaluation does."""
    transactions_df = get_first_arrivals(
        valid_payments(payments_df), ["transaction_id"]
    ).drop("beneficiary_id", "payment_type")
    window_start = reaching_back("event_time", str(window // MILLISECOND))
    stats_df = window_statistics(
        materialize(transactions_df), ["payee_id"], window_start
    )
    return stats_df.select(
        "transaction_id",
        "payee_id",
        "window_count",
        "amount_sum",
        "amount_avg",
        "amount_min",
        "amount_max",
    )


def _run_screening(spark: SparkSession, data_dir: str, *rules: str) -> DataFrame:
    return PaymentScreening.over(spark, data_dir, rules=rules).run().result()


def fraud_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for large monthly totals between two accounts and large daily totals to one beneficiary.

    The thresholds are more than 20 million in 30 days and at least 10 million in 24 hours, respectively. Each total
    covers the transactions received so far, including refunds. Every transaction whose window total meets the
    threshold triggers an alert.
    """
    return _run_screening(
        spark, data_dir, MONTHLY_SUM_BETWEEN_ACCOUNTS, DAILY_SUM_TO_BENEFICIARY
    ).selectExpr(
        "int(rule_id)",
        "transaction_id",
        "payee_id",
        "beneficiary_id",
        "triggering_value AS window_sum",
    )


def fraud_count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for transactions whose payment type had fewer than 300 transactions in the past 24 hours.

    Low volume may indicate a broken payment channel. The window ends at the transaction's event time and includes
    only the transactions received so far.
    """
    alerts_df = _run_screening(spark, data_dir, LOW_DAILY_VOLUME)
    return alerts_df.selectExpr(
        "transaction_id", "payment_type", "bigint(triggering_value) AS window_count"
    )


def fraud_count_reset_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for payment types that reach 100 transactions in 24 hours, resetting the count after each alert.

    The reset produces one alert per 100 transactions instead of one for every transaction past the threshold.
    """
    alerts_df = _run_screening(spark, data_dir, DAILY_COUNT_WITH_RESET)
    return alerts_df.selectExpr(
        "transaction_id", "payment_type", "bigint(triggering_value) AS window_count"
    )


def payee_rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its payee's rolling 24-hour count, sum, mean, minimum and maximum.

    Use this to choose thresholds for new rules. The statistics are exact and never include transactions that
    arrived later.
    """
    return rolling_payee_statistics(PAYMENTS.load(spark, data_dir))


def fraud_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each current rule would have raised on all historical payments.

    Paused rules are included to show the effect of enabling them. Clear commands are not replayed.
    """
    return RuleBacktest.over(spark, data_dir).run().result()
