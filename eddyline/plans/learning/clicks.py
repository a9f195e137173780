"""Ad click prediction: batch training, online learning and model evaluation."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expr, lit, struct

from eddyline.functions.sampling import is_sampled
from eddyline.functions.time import pane_number
from eddyline.job import BatchJob, Output, Work
from eddyline.operators.joins import lookup_join
from eddyline.plans.learning.ad_features import (
    CATEGORICAL_COLUMNS,
    IS_LABELLED,
    SCALING_SCHEMA,
    nonzero_entries,
    fit_scaling,
    hash_features,
    standardise,
)
from eddyline.plans.learning.ftrl import (
    FEATURES_TYPE,
    INTERCEPT,
    OnlineLearner,
    sigmoid_sql,
)
from eddyline.plans.learning.metrics import THRESHOLD, ScoreEvaluator
from eddyline.sources.inputs import AD_IMPRESSIONS
from eddyline.sources.tables import AppendTable, SnapshotTable
from eddyline.streaming.job import MicroBatch, State

_IS_LIVE_EXAMPLE = f"feed = 'live' AND {IS_LABELLED}"
_PREDICTED_SQL = f"string(int(probability > {THRESHOLD})) AS predicted"
_SATURATION_MARGIN = 35.0


def _with_intercept(features: Column) -> Column:
    intercept = struct(lit(INTERCEPT).alias("feature"), lit(1.0).alias("value"))
    return concat(array(intercept), features.cast(FEATURES_TYPE))


@dataclass(kw_only=True)
class ClickModel(BatchJob):
    """Fit logistic regression on the history feed and score every live impression.

    ``scaling`` and ``weights`` are saved to warm-start ``OnlineClickPrediction``.
    """

    reads = AD_IMPRESSIONS
    scaling = Output(SnapshotTable, SCALING_SCHEMA)
    weights = Output(SnapshotTable, "feature string, weight double")
    scores = Output(
        SnapshotTable,
        "msg_id bigint, click string, probability double, predicted string",
    )

    iterations: int = 10
    regularisation: float = 0.01
    score_live: bool = True

    def process(self, ctx: Work) -> None:
        impressions_df = self.read_source()
        self.scaling.write(fit_scaling(impressions_df.filter("feed = 'history'")))
        hashed_df = hash_features(
            standardise(impressions_df, self.scaling.read().first())
        )
        train_df = hashed_df.filter(f"feed = 'history' AND {IS_LABELLED}").selectExpr(
            "features", "double(click) AS label"
        )
        weights, scored_df = self._fit_and_score(
            train_df, hashed_df.filter("feed = 'live'")
        )
        weights_table = pa.table(
            {"feature": list(weights), "weight": list(weights.values())}
        )
        ctx.write(
            self.weights, self.spark.createDataFrame(weights_table).hint("rebalance")
        )
        if self.score_live:
            ctx.write(self.scores, scored_df.selectExpr("*", _PREDICTED_SQL))

    def _fit_and_score(
        self, train_df: DataFrame, live_df: DataFrame
    ) -> tuple[dict[str, float], DataFrame]:
        """Return the weights by feature index and ``live_df`` with a ``probability`` (0.5 if ``train_df`` is empty)."""
        if train_df.isEmpty():
            return {INTERCEPT: 0.0}, live_df.withColumn("probability", lit(0.5))
        # Numeric features are already standardised, and scaling rare categories would weaken their regularisation.
        estimator = LogisticRegression(
            maxIter=self.iterations,
            regParam=self.regularisation,
            standardization=False,
            family="binomial",
        )
        model = estimator.fit(train_df)
        weights = {
            str(index): weight
            for index, weight in enumerate(model.coefficients.toArray().tolist())
            if weight
        }
        # Clip the intercept: single-class training data makes it infinite, which would prevent further learning.
        weights[INTERCEPT] = min(
            max(model.intercept, -_SATURATION_MARGIN), _SATURATION_MARGIN
        )
        return weights, model.transform(live_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )

    def result(self) -> DataFrame:
        return self.scores.read()


@dataclass(kw_only=True)
class ClickWeights(OnlineLearner):
    """Train a model from scratch with one interpretable weight per categorical value in the live impressions."""

    reads = AD_IMPRESSIONS

    def stream(self) -> DataFrame:
        feature_names_sql = ", ".join(
            f"concat('{name}=', {name})" for name in CATEGORICAL_COLUMNS
        )
        features = expr(
            f"transform(array_compact(array({feature_names_sql})), name -> struct(name, 1d))"
        )
        return (
            self.source_stream()
            .filter(_IS_LIVE_EXAMPLE)
            .select(
                "msg_id",
                pane_number("arrived_at", self.step_length).alias("step"),
                col("click").cast("double").alias("label"),
                _with_intercept(features).alias("features"),
            )
        )

    def process(self, batch: MicroBatch) -> None:
        self.learn(batch, batch.keep(batch.rows, partition_by=["step"]))

    def result(self) -> DataFrame:
        return self.latest_model().select("feature", "weight", "impressions")


@dataclass(kw_only=True)
class OnlineClickPrediction(OnlineLearner, ScoreEvaluator):
    """Train a click model online on part of the live stream, and score and evaluate the rest as a holdout set.

    ``batch_model`` is the output location of ``ClickModel``, whose scaling and weights provide the warm start.
    """

    reads = AD_IMPRESSIONS
    predictions = Output(
        AppendTable,
        "msg_id bigint, click string, scored boolean, probability double, predicted string",
    )
    scaling = State(SnapshotTable, SCALING_SCHEMA)

    batch_model: str
    scored_share: float = 0.5

    def prepare(self) -> None:
        self.scaling.initialise(
            ClickModel.scaling.open(self.spark, self.batch_model).read()
        )
        initial_model_df = self.learner.starting_at(
            ClickModel.weights.open(self.spark, self.batch_model).read()
        )
        self.models.write(initial_model_df.withColumn("step", lit(0)), version=0)

    def stream(self) -> DataFrame:
        hashed_df = hash_features(
            standardise(
                self.source_stream().filter(_IS_LIVE_EXAMPLE),
                self.scaling.read().first(),
            )
        )
        return hashed_df.select(
            "msg_id",
            "arrived_at",
            "click",
            is_sampled("msg_id", self.scored_share).alias("scored"),
            pane_number("arrived_at", self.step_length).alias("step"),
            col("click").cast("double").alias("label"),
            _with_intercept(nonzero_entries("features")).alias("features"),
        )

    def process(self, batch: MicroBatch) -> None:
        examples_df = batch.keep(batch.rows, partition_by=["step"])
        steps = self.learn(batch, examples_df, trains="NOT scored")
        if not steps:
            return
        impression_cols = ["msg_id", "arrived_at", "click", "scored"]
        features_df = examples_df.filter("scored").selectExpr(
            *impression_cols, "step", "inline(features)"
        )
        scored_df = batch.keep(
            lookup_join(
                features_df,
                self.weights_in_force(features_df, steps),
                ["step", "feature"],
                "left",
            )
            .groupBy(*impression_cols)
            .agg(
                expr(
                    f"{sigmoid_sql('coalesce(sum(weight * value), 0)')} AS probability"
                )
            )
        )
        train_df = examples_df.filter("NOT scored").select(*impression_cols)
        batch.write(
            self.predictions,
            scored_df.unionByName(train_df, allowMissingColumns=True).selectExpr(
                "*", _PREDICTED_SQL
            ),
        )
        self.evaluate(
            batch,
            self.count_labels(
                scored_df.withColumnRenamed("probability", "score"), by="score"
            ),
        )

    def result(self) -> DataFrame:
        return self.predictions.read()


@dataclass(kw_only=True)
class SiteBaseline(ScoreEvaluator):
    """Evaluate a baseline that scores each live impression with its site's historical click-through rate."""

    reads = AD_IMPRESSIONS
    also_reads = {"history": AD_IMPRESSIONS}
    site_rates = State(SnapshotTable, "site_id string, score double")

    history: str

    def prepare(self) -> None:
        by_site = (
            self.read_other("history")
            .filter(f"feed = 'history' AND {IS_LABELLED}")
            .groupBy("site_id")
        )
        self.site_rates.initialise(
            by_site.agg(expr("count_if(click = '1') / count(*) AS score"))
        )

    def stream(self) -> DataFrame:
        return (
            self.source_stream()
            .filter(_IS_LIVE_EXAMPLE)
            .select("arrived_at", "click", "site_id")
        )

    def process(self, batch: MicroBatch) -> None:
        label_counts_df = self.count_labels(batch.rows, by="site_id")
        self.evaluate(
            batch,
            label_counts_df.join(self.site_rates.read(), "site_id", "left").fillna(
                {"score": 0.0}
            ),
        )

    def result(self) -> DataFrame:
        return self.metrics.read()


def click_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the click probability of each live impression using a model trained on the history file.

    The model uses standardised numeric features and hashed categorical features. A probability above 0.5 is
    classified as a click.
    """
    return ClickModel.over(spark, data_dir).run().result()


def ftrl_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature weights after one FTRL update per 10 seconds of the live stream.

    Features have names like ``banner_pos=1``, so the weights show which values predict clicks. Weights start at zero.
    """
    return ClickWeights.over(spark, data_dir).run().result()


def online_click_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labelled live impressions, scoring half with a model trained online on the other half.

    The model is warm-started from the batch model and updated every 10 seconds. Each holdout impression is scored
    by the model version active when it arrived, and its label is used only for evaluation.
    """
    batch_model_path = ClickModel.over(spark, data_dir, score_live=False).run().output
    return (
        OnlineClickPrediction.over(spark, data_dir, batch_model=batch_model_path)
        .run()
        .result()
    )


def click_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the site baseline's accuracy, AUC and confusion matrix, per 10-second window and cumulatively.

    A trained model should outperform this baseline. The AUC is exact, and is null until both classes have been seen.
    """
    return SiteBaseline.over(spark, data_dir).run().result()
