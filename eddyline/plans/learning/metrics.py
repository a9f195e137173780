"""Accuracy, exact AUC and the confusion matrix of streamed scores, per window and cumulatively."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    log2,
    rint,
    shiftleft,
    timestamp_micros,
)

from eddyline.functions.time import SECOND, to_micros, pane_number
from eddyline.job import Output
from eddyline.operators.lookback import lookback
from eddyline.operators.scan import scan, total
from eddyline.session import Materialiser
from eddyline.sources.tables import CounterTable, KeyedTable
from eddyline.streaming.job import MicroBatch, State, StreamJob

THRESHOLD = 0.5

# A score in [0, 1] is stored as an integer *level*: its IEEE 754 bit pattern, which preserves sort order.
_SCORE_LEVELS = 2**62
_PREDICTED_POSITIVE = f"level > {int.from_bytes(struct.pack('>d', THRESHOLD))}"
_CONFUSION_MATRIX_EXPRS = {
    "tp": f"sum(if({_PREDICTED_POSITIVE}, positives, 0))",
    "fp": f"sum(if({_PREDICTED_POSITIVE}, negatives, 0))",
    "tn": f"sum(if({_PREDICTED_POSITIVE}, 0, negatives))",
    "fn": f"sum(if({_PREDICTED_POSITIVE}, 0, positives))",
}


def score_level(score: Column) -> Column:
    """Return a score's bit pattern as an integer. Distinct scores, however small, map to distinct levels."""
    # log2 may round across a power of two, so correct the exponent by comparing the score with that power.
    rounded_exponent = greatest(rint(log2(score)), lit(-1021.0))
    exponent = rounded_exponent - (score < F.pow(lit(2.0), rounded_exponent)).cast(
        "int"
    )
    mantissa = score / F.pow(lit(2.0), exponent) * 2.0**52
    return shiftleft((exponent + 1022).cast("bigint"), 52) + mantissa.cast("bigint")


def compute_binary_metrics(
    histogram: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Compute per-window (coverage ``window``) and cumulative (coverage ``all``) metrics for each ``window``.

    ``histogram`` holds the ``positives`` and ``negatives`` per window and score ``level``. AUC is derived from
    ``lead``: the number of concordant positive-negative pairs minus the discordant ones. Each bin contributes the
    pairs that it forms with earlier bins, so the metrics are computed incrementally.
    """
    # Compare each bin with lower scores in its own window, and with lower and higher scores in all windows so far.
    comparisons_expr = "stack(3, window, 1, NULL, 1, NULL, -1) AS (only_window, sign)"
    comparison_counts = lookback(
        histogram.selectExpr("*", comparisons_expr),
        ["only_window", "sign"],
        time="sign * level",
        since=f"-{_SCORE_LEVELS}",
        until="sign * level - 1",
        sums={"other_positives": "positives", "other_negatives": "negatives"},
        order=["window", "level"],
    )
    net_concordant_expr = "sum(sign * (double(positives) * other_negatives - double(negatives) * other_positives))"
    window_aggs = {**_CONFUSION_MATRIX_EXPRS, "own_lead": net_concordant_expr}
    window_totals = materialise(
        comparison_counts.groupBy("window").agg(
            *(
                expr(f"{agg} FILTER (WHERE only_window IS NOT NULL) AS {name}")
                for name, agg in window_aggs.items()
            ),
            expr(f"{net_concordant_expr} FILTER (WHERE only_window IS NULL) AS lead"),
        )
    )
    measures = [*_CONFUSION_MATRIX_EXPRS, "lead"]
    running_totals = scan(
        window_totals,
        [],
        ["window"],
        **{f"all_{name}": total(name) for name in measures},
    )
    unpivoted = running_totals.selectExpr(
        "window",
        f"stack(2, 'window', tp, fp, tn, fn, own_lead, 'all', {', '.join(f'all_{name}' for name in measures)}) "
        f"AS (coverage, {', '.join(measures)})",
    )
    auc_expr = "(1 + try_divide(lead, double(tp + fn) * (fp + tn))) / 2"
    return unpivoted.selectExpr(
        "* EXCEPT (lead)",
        "(tp + tn) / (tp + fp + tn + fn) AS accuracy",
        f"{auc_expr} AS auc",
    )


@dataclass(kw_only=True)
class ScoreEvaluator(StreamJob):
    """Maintain binary classification metrics for a job's scores, per ``report_length`` of arrival time."""

    metrics = Output(
        KeyedTable,
        "window_end timestamp, coverage string, tp bigint, fp bigint, tn bigint, fn bigint, "
        "accuracy double, auc double",
        keys=["window_end", "coverage"],
    )
    cells = State(
        CounterTable,
        "window bigint, level bigint, positives bigint, negatives bigint",
        keys=["window", "level"],
    )

    report_length: timedelta = 10 * SECOND

    def count_labels(self, impressions: DataFrame, by: str) -> DataFrame:
        """Count the ``positives`` and ``negatives`` in labelled impressions, grouped by ``window`` and ``by``."""
        return impressions.groupBy(
            pane_number("arrived_at", self.report_length).alias("window"), by
        ).agg(
            expr("count_if(click = '1') AS positives"),
            expr("count_if(click = '0') AS negatives"),
        )

    def evaluate(self, batch: MicroBatch, counts: DataFrame) -> None:
        """Add per-``score`` label counts to the state, and upsert the metrics of the affected windows."""
        new_counts = batch.store(
            self.cells,
            self._add_up(counts.withColumn("level", score_level(col("score")))),
        )
        first_window = new_counts.agg(F.min("window")).first()[0]
        if first_window is None:
            return
        # Windows before this batch are final, so they can be collapsed into a single histogram.
        previous_counts = batch.previous(self.cells).withColumn(
            "window", greatest("window", lit(first_window - 1))
        )
        histogram = (
            batch.keep(self._add_up(new_counts.union(previous_counts)))
            if self.cells.parts(batch.version)
            else new_counts
        )
        updated_metrics = compute_binary_metrics(histogram, batch.keep).filter(
            col("window") >= first_window
        )
        window_end = timestamp_micros(
            (col("window") + 1) * to_micros(self.report_length)
        )
        batch.write(self.metrics, updated_metrics.withColumn("window_end", window_end))

    def _add_up(self, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*self.cells.keys).agg(
            *(F.sum(name).alias(name) for name in self.cells.values)
        )
