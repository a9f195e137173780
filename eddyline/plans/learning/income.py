"""Income classification of census records with gradient-boosted trees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from eddyline.job import BatchJob, Output, Work
from eddyline.session import checkpoint_root
from eddyline.sources.inputs import CENSUS_RECORDS
from eddyline.sources.tables import SnapshotTable

NUMERIC_FEATURES = ["age", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORICAL_FEATURES = ["workclass", "education", "marital_status", "occupation"]

_NUMERIC_FILL_VALUE = -1


def fit_target_encoding(train_df: DataFrame) -> DataFrame:
    """Compute the mean label (``share``) per categorical ``feature`` and ``value``. Null is its own category."""
    unpivoted = train_df.unpivot("label", CATEGORICAL_FEATURES, "feature", "value")
    return unpivoted.groupBy("feature", "value").agg(avg("label").alias("share"))


def with_features(
    records: DataFrame, encodings: DataFrame, global_mean: float
) -> DataFrame:
    """Add the ``features`` vector, target-encoding each category as its share of high incomes.

    Trees order categories by mean label anyway, and a join avoids collecting the vocabulary on one machine.
    Categories not seen in training fall back to the global mean.
    """
    for name in CATEGORICAL_FEATURES:
        lookup = encodings.filter(col("feature") == name).selectExpr(
            f"value AS {name}_value", f"share AS {name}_share"
        )
        records = records.join(
            lookup, col(name).eqNullSafe(col(f"{name}_value")), "left"
        )
    defaults = {
        **dict.fromkeys(NUMERIC_FEATURES, _NUMERIC_FILL_VALUE),
        **{f"{name}_share": global_mean for name in CATEGORICAL_FEATURES},
    }
    return VectorAssembler(inputCols=list(defaults), outputCol="features").transform(
        records.fillna(defaults)
    )


@dataclass(kw_only=True)
class IncomePrediction(BatchJob):
    """Fit gradient-boosted trees on the training file, and classify every record in the test file."""

    reads = CENSUS_RECORDS
    predictions = Output(
        SnapshotTable, "line_id bigint, income_label string, predicted string"
    )

    trees: int = 20
    depth: int = 4
    seed: int = 0

    def process(self, ctx: Work) -> None:
        checkpoint_root(self.spark)
        records = self.read_source()
        train_df = records.filter(
            "file_name = 'train' AND income_label IN ('low', 'high')"
        ).selectExpr(
            *NUMERIC_FEATURES,
            *CATEGORICAL_FEATURES,
            "double(income_label = 'high') AS label",
        )
        classified = self._classify(ctx, train_df, records.filter("file_name = 'test'"))
        ctx.write(
            self.predictions,
            classified.selectExpr(
                "*", "if(prediction = 1, 'high', 'low') AS predicted"
            ),
        )

    def _classify(
        self, ctx: Work, train_df: DataFrame, test_df: DataFrame
    ) -> DataFrame:
        """Add a ``prediction`` column from a model fitted on ``train_df``, or 0 if there is no training data."""
        global_mean = train_df.agg(avg("label")).first()[0]
        if global_mean is None:
            return test_df.withColumn("prediction", lit(0))
        encodings = ctx.keep(fit_target_encoding(train_df))
        classifier = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=5,
            seed=self.seed,
        )
        model = classifier.fit(
            ctx.keep(
                with_features(train_df, encodings, global_mean).select(
                    "features", "label"
                )
            )
        )
        return model.transform(with_features(test_df, encodings, global_mean))

    def result(self) -> DataFrame:
        return self.predictions.read()


def gbdt_income_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test record with its predicted income class.

    Twenty gradient-boosted trees are fitted on the labelled training records. Records with missing values or unseen
    categories are also classified.
    """
    return IncomePrediction.over(spark, data_dir).run().result()
