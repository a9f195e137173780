"""Test matrix factorisation shuffle volume, and that partitioning does not affect the factors."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import DataFrame

from eddyline.operators.factorisation import Factorisation
from eddyline.plans.learning.ratings import RatingPrediction
from eddyline.session import default_settings, materialize
from tests.support import RecordingMaterialiser, collect_rows

USERS, PRODUCTS, RATINGS = 101, 103, 30_000


@pytest.fixture
def ratings(spark) -> DataFrame:
    """Return skewed ratings where one user accounts for a third of the rows and one product for another third."""
    return spark.range(RATINGS).selectExpr(
        "id AS msg_id",
        f"if(id % 3 = 0, 0, id % {USERS}) AS user_id",
        f"if(id % 3 = 1, 0, id % {PRODUCTS}) AS product_id",
        "CAST(1 + id % 5 AS decimal(5,1)) AS score",
    )


def test_iteration_shuffles_factors_but_not_ratings(spark, ratings):
    shuffle_record_counts = []
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for iterations in (1, 2):
            Factorisation(rank=3, iterations=iterations).fit(
                ratings, recorder := RecordingMaterialiser()
            )
            shuffle_record_counts.append(
                sum(recorder.counts("Exchange", "shuffleRecordsWritten"))
            )
    assert shuffle_record_counts[1] - shuffle_record_counts[0] <= min(
        RATINGS, (USERS + PRODUCTS) * spark.sparkContext.defaultParallelism
    )


def test_splitting_hot_keys_across_blocks_does_not_change_factors(ratings, monkeypatch):
    estimator = Factorisation(rank=3, iterations=2)
    baseline = estimator.fit(ratings, materialize)
    monkeypatch.setattr("eddyline.operators.factorisation._RATINGS_PER_BLOCK", 1_000)
    for actual_df, expected_df in zip(
        estimator.fit(ratings, materialize), baseline, strict=True
    ):
        (ids, factors), (expected_ids, expected_factors) = (
            zip(*sorted(collect_rows(df))) for df in (actual_df, expected_df)
        )
        assert ids == expected_ids
        assert np.array(factors) == pytest.approx(np.array(expected_factors))


def test_rating_prediction_does_not_shuffle_ratings_every_iteration(
    spark, ratings, tmp_path
):
    job = RatingPrediction.over(spark, tmp_path, rank=3, iterations=5)
    recorder = RecordingMaterialiser()
    ratings.write.parquet(job.source)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.process(SimpleNamespace(keep=recorder, write=lambda _, df: recorder(df)))
    assert sum(recorder.counts("Exchange", "shuffleRecordsWritten")) < 6 * RATINGS


def test_checkpoint_interval_does_not_change_factors(ratings, monkeypatch):
    materialized_columns = []

    def record_and_materialize(df: DataFrame) -> DataFrame:
        materialized_columns.extend(df.columns)
        return materialize(df)

    estimator = Factorisation(rank=3, iterations=6)
    default_interval_factors = estimator.fit(ratings, record_and_materialize)
    assert materialized_columns.count("factors") == 4
    monkeypatch.setattr(
        "eddyline.operators.factorisation._ITERATIONS_PER_CHECKPOINT", 1
    )
    for actual_df, expected_df in zip(
        default_interval_factors, estimator.fit(ratings, materialize), strict=True
    ):
        assert sorted(collect_rows(actual_df)) == sorted(collect_rows(expected_df))
