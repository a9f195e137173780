"""Feature engineering for ad impressions: numeric standardisation and feature hashing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    stddev_samp,
    unwrap_udt,
    when,
)

from eddyline.job import Output
from eddyline.sources.inputs import AD_IMPRESSIONS
from eddyline.sources.tables import AppendTable, SnapshotTable
from eddyline.streaming.job import MicroBatch, StreamJob

# Input columns for the click models and the size of the hashed feature vector.
NUMERIC_COLUMNS = ["c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21"]
CATEGORICAL_COLUMNS = [
    "c1",
    "banner_pos",
    "site_id",
    "site_domain",
    "site_category",
    "app_domain",
    "app_category",
    "device_id",
    "device_model",
    "device_type",
    "device_conn_type",
]
NUM_FEATURES = 30_000

IS_LABELLED = "click IN ('0', '1')"
SCALING_SCHEMA = "means array<double>, deviations array<double>"
_SCALED_SCHEMA = "msg_id bigint, feed string, " + ", ".join(
    f"{name} double" for name in NUMERIC_COLUMNS
)


def fit_scaling(history_df: DataFrame) -> DataFrame:
    """Return one row with the ``means`` and sample standard ``deviations`` of the numeric features."""
    return history_df.agg(
        array(*map(avg, NUMERIC_COLUMNS)).alias("means"),
        array(*map(stddev_samp, NUMERIC_COLUMNS)).alias("deviations"),
    )


def standardise(impressions_df: DataFrame, scaling_stats: Row) -> DataFrame:
    """Replace each numeric feature with its z-score, or 0 if its standard deviation is zero or undefined."""
    return impressions_df.withColumns(
        {
            name: (
                (col(name) - mean) / stddev
                if stddev
                else when(col(name).isNotNull(), 0.0)
            )
            for name, mean, stddev in zip(
                NUMERIC_COLUMNS, scaling_stats.means, scaling_stats.deviations
            )
        }
    )


def hash_features(impressions_df: DataFrame) -> DataFrame:
    """Add a sparse ``features`` vector. Categorical features add 1 to their hash bucket; numeric ones add their value."""
    hasher = FeatureHasher(
        inputCols=CATEGORICAL_COLUMNS + NUMERIC_COLUMNS,
        categoricalCols=CATEGORICAL_COLUMNS,
        numFeatures=NUM_FEATURES,
        outputCol="features",
    )
    return hasher.transform(impressions_df)


def nonzero_entries(vector_col: str) -> Column:
    """Return the ``feature`` index and ``value`` of each non-zero entry of a sparse vector, in index order."""
    vector_struct = unwrap_udt(vector_col)
    entries = arrays_zip(vector_struct["indices"], vector_struct["values"]).cast(
        "array<struct<feature: int, value: double>>"
    )
    return F.filter(entries, lambda entry: entry.value != 0)


@dataclass(kw_only=True)
class FeatureScaling(StreamJob):
    """Standardise numeric features in the ``history`` file and the live stream, fitting once on historical data."""

    reads = AD_IMPRESSIONS
    also_reads = {"history": AD_IMPRESSIONS}
    scaling = Output(SnapshotTable, SCALING_SCHEMA)
    scaled_history = Output(SnapshotTable, _SCALED_SCHEMA)
    scaled_live = Output(AppendTable, _SCALED_SCHEMA)

    history: str

    def prepare(self) -> None:
        history_df = self.read_other("history").filter("feed = 'history'")
        self.scaling.initialise(fit_scaling(history_df))
        self.scaled_history.initialise(
            standardise(history_df, self.scaling.read().first())
        )

    def stream(self) -> DataFrame:
        live_df = (
            self.source_stream()
            .filter("feed = 'live'")
            .select("msg_id", "feed", *NUMERIC_COLUMNS)
        )
        return standardise(live_df, self.scaling.read().first())

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.scaled_live, batch.rows)

    def result(self) -> DataFrame:
        scaled_df = self.scaled_history.read().union(self.scaled_live.read())
        return scaled_df.withColumnsRenamed(
            {name: name.replace("c", "z") for name in NUMERIC_COLUMNS}
        )


def ad_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each impression's eight numeric features using statistics from the history file.

    Live rows never update the statistics, which keeps scaling consistent between training and serving. Nulls are
    preserved.
    """
    return FeatureScaling.over(spark, data_dir).run().result()


def ad_feature_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each impression's 19 unscaled features into a sparse vector and return its non-zero entries.

    Hashing into 30,000 buckets needs no vocabulary, so new sites and devices do not require a refit. Colliding
    features are summed.
    """
    hashed_df = hash_features(AD_IMPRESSIONS.load(spark, data_dir)).withColumn(
        "entries", nonzero_entries("features")
    )
    return hashed_df.selectExpr(
        "msg_id",
        "entries.feature AS slots",
        "entries.value AS slot_values",
        "aggregate(entries.value, 0d, (total, value) -> total + value) AS value_sum",
    )
