"""Online logistic regression using FTRL-Proximal, with the model stored as a table.

The method is from McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). Here each step
trains on all examples in one arrival-time interval. Scoring is a join with the model and training is an
aggregation by feature, so neither the examples nor the model has to fit on one machine.

An *example* has ``msg_id``, ``step``, ``label`` and ``features``, an array of ``feature`` and ``value`` structs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from eddyline.functions.time import SECOND
from eddyline.job import Output
from eddyline.sources.tables import KeyedTable, SnapshotTable
from eddyline.streaming.job import MicroBatch, State, StreamJob

INTERCEPT = "intercept"
MODEL_SCHEMA = "feature string, z double, n double, weight double, impressions bigint"
FEATURES_TYPE = "array<struct<feature: string, value: double>>"


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: the learning rate ``alpha``, its smoothing term ``beta``, and the L1 and L2 penalties."""

    alpha: float = 0.1
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def starting_at(self, weights: DataFrame) -> DataFrame:
        """Initialise an untrained model with the given ``weight`` for each ``feature``."""
        z_expr = (
            f"-weight * {self.beta / self.alpha + self.l2}d - sign(weight) * {self.l1}d"
        )
        return weights.selectExpr(
            "feature", f"{z_expr} AS z", "0d AS n", "weight", "0L AS impressions"
        )

    def step(self, model: DataFrame, examples: DataFrame) -> DataFrame:
        """Return the model after one update, scoring all ``examples`` with the pre-update weights."""
        # Shuffle whole examples first. While the model is small enough to broadcast, exploded terms need no shuffle.
        terms = examples.repartition("msg_id").selectExpr(
            "msg_id", "label", "inline(features)"
        )
        weighted = terms.join(model.select("feature", "weight"), "feature", "left")
        margin = "coalesce(sum(weight * value) OVER (PARTITION BY msg_id), 0)"
        gradients = weighted.selectExpr(
            "feature",
            f"({sigmoid_sql(margin)} - label) * value AS g",
            "1L AS impressions",
        )
        totals = (
            model.select("feature", "z", "n", "weight", "impressions")
            .unionByName(gradients, allowMissingColumns=True)
            .groupBy("feature")
            .agg(
                *(
                    expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in ("z", "n", "weight", "g", "impressions")
                )
            )
        )
        z_expr = f"z + g - weight * (sqrt(n + g * g) - sqrt(n)) / {self.alpha}d"
        updated = totals.selectExpr(
            "feature", f"{z_expr} AS z", "n + g * g AS n", "impressions"
        )
        weight_expr = f"-(z - {self.l1}d * sign(z)) / (({self.beta}d + sqrt(n)) / {self.alpha}d + {self.l2}d)"
        return updated.selectExpr(
            "feature",
            "z",
            "n",
            f"if(abs(z) <= {self.l1}d, 0d, {weight_expr}) AS weight",
            "impressions",
        )


def sigmoid_sql(margin: str) -> str:
    """Return the SQL sigmoid expression that converts a margin to a probability."""
    return f"1 / (1 + exp(-{margin}))"


@dataclass(kw_only=True)
class OnlineLearner(StreamJob):
    """Run one training step per ``step_length`` of arrival time, and publish the model after each.

    Version ``k`` of ``models`` is the model in effect from the start of interval ``k``; a step writes only the features
    that it updated. The latest interval may still receive examples, so its update is written to ``provisional`` and
    recomputed when they arrive. The steps therefore do not depend on batch boundaries.
    """

    models = Output(
        KeyedTable, f"{MODEL_SCHEMA}, step bigint", keys=["feature"], versions_kept=None
    )
    provisional = Output(SnapshotTable, f"{MODEL_SCHEMA}, step bigint")
    pending = State(
        SnapshotTable,
        f"msg_id bigint, step bigint, label double, features {FEATURES_TYPE}",
    )

    learner: FtrlParams = FtrlParams()
    step_length: timedelta = 10 * SECOND

    def learn(
        self, batch: MicroBatch, examples: DataFrame, trains: str = "true"
    ) -> range:
        """Train on ``examples`` (stored by ``step``) matching the ``trains`` predicate, and return the step range."""
        pending = batch.previous(self.pending)
        steps = sorted(
            row.step
            for row in examples.select("step")
            .union(pending.select("step"))
            .distinct()
            .collect()
        )
        train_df = examples.filter(trains).select(*pending.columns).union(pending)
        for step in steps:
            step_examples = train_df.filter(col("step") == step)
            model_subset = self.models.read(
                before=step + 1, among=step_examples.selectExpr("inline(features)")
            )
            updates = self.learner.step(model_subset, step_examples).withColumn(
                "step", lit(step + 1)
            )
            if step < steps[-1]:
                self.models.write(updates, step + 1)
            else:
                batch.write(self.provisional, updates)
                batch.write(self.pending, step_examples)
        return range(steps[0], steps[-1] + 1) if steps else range(0)

    def weights_in_force(self, terms: DataFrame, steps: range) -> DataFrame:
        """Look up the ``weight`` for each ``step`` and ``feature`` in ``terms``, as of the start of that step."""
        lookup_keys = terms.select("step", "feature").distinct()
        updates = self.models.written(steps.start + 1, until=steps.stop)
        weights = (
            self.models.read(before=steps.start + 1, among=lookup_keys)
            .union(updates)
            .select(*lookup_keys.columns, "weight")
        )
        as_of_expr = "last(weight) IGNORE NULLS OVER (PARTITION BY feature ORDER BY step) AS weight"
        timeline = weights.unionByName(lookup_keys, allowMissingColumns=True)
        return (
            timeline.selectExpr(
                *lookup_keys.columns, as_of_expr, "weight IS NULL AS asks"
            )
            .filter("asks")
            .drop("asks")
        )

    def latest_model(self) -> DataFrame:
        """Return the model trained on all examples so far, including the provisional update."""
        provisional = self.provisional.read()
        return (
            self.models.read()
            .join(provisional, "feature", "left_anti")
            .union(provisional)
        )
