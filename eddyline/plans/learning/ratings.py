"""Rating prediction by matrix factorisation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from eddyline.functions.sampling import is_sampled
from eddyline.job import BatchJob, Output, Work
from eddyline.operators.factorisation import FACTORS_SCHEMA, Factorisation, predict
from eddyline.sources.inputs import RATINGS, USER_BEHAVIOR
from eddyline.sources.tables import SnapshotTable

TRAIN_FRACTION = 0.8


@dataclass(kw_only=True)
class _AlsTrainer(BatchJob):
    reads = RATINGS

    rank: int = Factorisation.rank
    iterations: int = Factorisation.iterations
    regularisation: float = Factorisation.regularisation
    seed: int = Factorisation.seed

    def samples(self) -> DataFrame:
        """Return the ratings with a non-null user, product and score. Repeated ratings are not deduplicated."""
        return (
            self.read_source()
            .select("msg_id", "user_id", "product_id", "score")
            .dropna()
        )

    def fit(self, ctx: Work, train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fit the model and return the user factors and product factors."""
        return Factorisation(
            self.rank, self.iterations, self.regularisation, self.seed
        ).fit(train_df, ctx.keep)


@dataclass(kw_only=True)
class RatingPrediction(_AlsTrainer):
    """Fit alternating least squares on a training split of the ratings, and predict all ratings.

    A prediction is null where the user or the product has no training row.
    """

    predictions = Output(
        SnapshotTable,
        "msg_id bigint, user_id bigint, product_id bigint, score decimal(5,1), held_out boolean, prediction double",
    )

    training_share: float = TRAIN_FRACTION

    def process(self, ctx: Work) -> None:
        ratings = self.samples().withColumn(
            "held_out", ~is_sampled("msg_id", self.training_share, self.seed)
        )
        ctx.write(
            self.predictions,
            predict(ratings, *self.fit(ctx, ratings.filter("NOT held_out"))),
        )

    def result(self) -> DataFrame:
        return self.predictions.read()


@dataclass(kw_only=True)
class RatingModel(_AlsTrainer):
    """Fit alternating least squares on all ratings, and store the factors of every user and product.

    User and product factors share one table, so that readers always get both from the same training run.
    """

    factors = Output(
        SnapshotTable, f"side string, {FACTORS_SCHEMA}", partition_by=["side"]
    )

    def process(self, ctx: Work) -> None:
        users, products = self.fit(ctx, self.samples())
        ctx.write(
            self.factors,
            users.selectExpr("'user' AS side", "*").union(
                products.selectExpr("'product'", "*")
            ),
        )

    def result(self) -> DataFrame:
        return self.factors.read()


@dataclass(kw_only=True)
class PairScoring(BatchJob):
    """Score each distinct user-item pair in the behaviour log. ``model`` is the output path of ``RatingModel``."""

    reads = USER_BEHAVIOR
    scores = Output(
        SnapshotTable,
        "user_id bigint, product_id bigint, user_factors array<double>, product_factors array<double>, "
        "prediction double",
    )

    model: str

    def process(self, ctx: Work) -> None:
        factors_table = RatingModel.factors.open(self.spark, self.model)
        if not factors_table.parts():
            raise ValueError(f"there is no rating model at {self.model}")
        factors = factors_table.read()
        factor_dfs = (
            factors.filter(col("side") == side).drop("side")
            for side in ("user", "product")
        )
        pairs = (
            self.read_source()
            .selectExpr("user_id", "item_id AS product_id")
            .dropna()
            .distinct()
        )
        ctx.write(self.scores, predict(pairs, *factor_dfs))

    def result(self) -> DataFrame:
        return self.scores.read()


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to a split: ``train`` for about 80%, and ``test`` for the rest.

    The split depends only on the message id, so it is deterministic across runs and clusters.
    """
    split_name = (
        when(is_sampled("msg_id", TRAIN_FRACTION), "train")
        .otherwise("test")
        .alias("split_name")
    )
    return RATINGS.load(spark, data_dir).select(
        "msg_id", "user_id", "product_id", split_name
    )


def als_rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the score predicted by a model trained with 20% of the ratings held out.

    The held-out rows show how well the recommender generalises to unseen ratings.
    """
    return RatingPrediction.over(spark, data_dir).run().result()


def als_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user-item pair in the behaviour log with a saved model trained on all ratings.

    Scoring is a separate job that never reads the ratings. A user or product without ratings has no factors, so
    its pairs have a null prediction.
    """
    return (
        PairScoring.over(
            spark, data_dir, model=RatingModel.over(spark, data_dir).run().output
        )
        .run()
        .result()
    )
