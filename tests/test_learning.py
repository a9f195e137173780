"""Test the fitted models for held-out accuracy, data leakage and robustness to outliers."""

from __future__ import annotations

import math
from collections.abc import Iterable
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from eddyline.operators.factorisation import Factorisation
from eddyline.plans.learning.clicks import (
    ClickModel,
    OnlineClickPrediction,
    click_logistic_regression,
)
from eddyline.plans.learning.flowers import (
    FLOWER_FEED,
    FLOWER_LINE_FORMAT,
    MEASUREMENT_COLUMNS,
    kmeans_clusters,
)
from eddyline.plans.learning.income import IncomePrediction, gbdt_income_prediction
from eddyline.plans.learning.ratings import (
    PairScoring,
    RatingModel,
    als_rating_prediction,
)
from eddyline.session import materialize
from eddyline.sources.feeds import accepted, select_feed
from eddyline.sources.inputs import (
    AD_IMPRESSIONS,
    CENSUS_RECORDS,
    RATINGS,
    RAW_LINES,
    USER_BEHAVIOR,
)
from tests.support import (
    make_messages,
    to_arrow_table,
    at,
    write_input_file,
    collect_rows,
)


def auc(predictions: pd.DataFrame) -> float:
    is_click = predictions.click == "1"
    rank_sum = predictions.probability.rank()[is_click].sum()
    num_clicks = is_click.sum()
    return (rank_sum - num_clicks * (num_clicks + 1) / 2) / (
        num_clicks * (len(predictions) - num_clicks)
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def update_rows(table: pa.Table, msg_ids: Iterable[int], **updates) -> pa.Table:
    target_ids = set(msg_ids)
    rows = [
        row | updates if row["msg_id"] in target_ids else row
        for row in table.to_pylist()
    ]
    return pa.Table.from_pylist(rows, table.schema)


def test_als_factors_match_dense_solution_on_skewed_ratings(spark):
    rng = np.random.default_rng(0)
    users = rng.integers(20, size=600)
    scores = rng.integers(1, 6, size=600)
    products = np.where(np.arange(600) % 3, rng.integers(12, size=600), 0)
    ratings_df = spark.createDataFrame(
        pa.table({"user_id": users, "product_id": products, "score": scores})
    )
    als = Factorisation(rank=3, iterations=2)

    def solve_factors(ids: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
        groups = [
            (fixed_factors[ids == entity_id], scores[ids == entity_id])
            for entity_id in range(ids.max() + 1)
        ]
        return np.array(
            [
                np.linalg.solve(x.T @ x + 0.1 * len(x) * np.eye(3), x.T @ y)
                for x, y in groups
            ]
        )

    def to_dense_matrix(factors_df: DataFrame) -> np.ndarray:
        return np.array([values for _, values in sorted(collect_rows(factors_df))])

    product_factors = to_dense_matrix(als.start(ratings_df))
    for _ in range(als.iterations):
        user_factors = solve_factors(users, product_factors[products])
        product_factors = solve_factors(products, user_factors[users])
    for actual_df, expected in zip(
        als.fit(ratings_df.repartition(4), materialize),
        (user_factors, product_factors),
        strict=True,
    ):
        assert to_dense_matrix(actual_df) == pytest.approx(expected)


def test_pair_scoring_uses_only_the_saved_model(spark, tmp_path):
    ratings = [
        (user, product, Decimal(1 + 4 * (user == product)), 0)
        for user in (1, 2)
        for product in (1, 2)
    ]
    write_input_file(tmp_path / "past", RATINGS, make_messages(ratings))
    views = [(1, 1), (1, 1), (1, 2), (1, 9), (9, 1), (None, 1)]
    write_input_file(
        tmp_path, USER_BEHAVIOR, make_messages((*view, 0, "pv", None) for view in views)
    )
    model_path = RatingModel.over(spark, tmp_path / "past", iterations=3).run().output

    scores_df = PairScoring.over(spark, tmp_path, model=model_path).run().result()
    liked, disliked, new_product, new_user = sorted(collect_rows(scores_df))
    assert (
        liked[4] == pytest.approx(np.dot(liked[2], liked[3]))
        and liked[4] > 4.5
        and disliked[4] < 1.5
    )
    assert (new_product[2:], new_user[2:]) == (
        (liked[2], None, None),
        (None, liked[3], None),
    )
    with pytest.raises(ValueError, match="no rating model"):
        PairScoring.over(spark, tmp_path, model=str(tmp_path / "nowhere")).run()


def test_rating_predictions_beat_mean_baseline(spark, sample_dir):
    predictions = to_pandas(als_rating_prediction(spark, sample_dir)).astype(
        {"score": float}
    )
    training = predictions[~predictions.held_out]
    held_out = predictions[predictions.held_out].dropna()

    assert predictions.held_out.mean() == pytest.approx(0.2, abs=0.03)
    is_known = predictions.user_id.isin(training.user_id) & predictions.product_id.isin(
        training.product_id
    )
    assert (np.isfinite(predictions.prediction) == is_known).all()
    assert (
        predictions.groupby(["user_id", "product_id"]).prediction.nunique().max() == 1
    )
    assert ((held_out.score - held_out.prediction) ** 2).mean() < (
        (held_out.score - training.score.mean()) ** 2
    ).mean()


def test_held_out_scores_do_not_influence_rating_predictions(spark, tmp_path):
    # The two users give opposite ratings, and their ids collide if truncated to 32 bits.
    score_by_user = {1: Decimal(5), 1 + 2**32: Decimal(1)}
    ratings = make_messages(
        (user, product % 5, score, 0)
        for user, score in score_by_user.items()
        for product in range(20)
    )
    table = to_arrow_table(
        [*ratings, (-1, at(0), None, 1, Decimal(3), 0)], RATINGS.schema
    )
    write_input_file(tmp_path / "given", RATINGS, table)
    original = to_pandas(
        als_rating_prediction(spark, str(tmp_path / "given"))
    ).sort_values("msg_id")
    write_input_file(
        tmp_path / "changed",
        RATINGS,
        update_rows(table, original.msg_id[original.held_out], score=Decimal(3)),
    )
    changed = to_pandas(
        als_rating_prediction(spark, str(tmp_path / "changed"))
    ).sort_values("msg_id")

    assert len(original) == len(ratings) and original.held_out.any()
    assert list(original.prediction) == pytest.approx(
        list(original.score.astype(float)), abs=0.5
    )
    assert list(changed.prediction) == pytest.approx(
        list(original.prediction), abs=1e-4
    )


def test_kmeans_assigns_each_point_to_nearest_centroid(spark, sample_dir):
    flowers_df = accepted(
        FLOWER_LINE_FORMAT.decode(
            select_feed(RAW_LINES.load(spark, sample_dir), FLOWER_FEED)
        )
    )
    assignments = to_pandas(
        kmeans_clusters(spark, sample_dir).join(
            flowers_df, ["msg_id", "category"], "full"
        )
    )
    distances = assignments[["distance_0", "distance_1", "distance_2"]].to_numpy()
    centroids = assignments.groupby("cluster_id")[MEASUREMENT_COLUMNS].mean().to_numpy()

    assert (distances.argmin(axis=1) == assignments.cluster_id).all()
    expected_distances = np.linalg.norm(
        assignments[MEASUREMENT_COLUMNS].to_numpy()[:, None] - centroids, axis=2
    )
    assert expected_distances.shape == distances.shape
    assert np.abs(distances - expected_distances).max() < 0.02


@pytest.mark.parametrize(
    ("others", "clusters"), [([], 1), (["1,1,1,1.1,b", "90,1,1,1,"], 3)]
)
def test_kmeans_assigns_up_to_k_distinct_points_to_separate_clusters(
    spark, tmp_path, others, clusters
):
    lines = ["1,1,1,1,a"] * 200 + others
    write_input_file(
        tmp_path,
        RAW_LINES,
        make_messages((FLOWER_FEED, line) for line in [*lines, "1,1,1,?,a", None]),
    )
    assignments = to_pandas(kmeans_clusters(spark, str(tmp_path)))
    assert len(assignments) == len(lines)
    assert (
        assignments.cluster_id.nunique()
        == len(assignments.drop(columns="msg_id").drop_duplicates())
        == clusters
    )


@pytest.mark.parametrize("lengths", [(1, 2), (1, 2, 10**151), (1, 2, 50, 10**200)])
def test_kmeans_handles_small_datasets_and_extreme_values(spark, tmp_path, lengths):
    write_input_file(
        tmp_path,
        RAW_LINES,
        make_messages((FLOWER_FEED, f"{length},1,1,1,a") for length in lengths),
    )
    rows = collect_rows(kmeans_clusters(spark, str(tmp_path)))
    assert len({row[2] for row in rows}) == min(3, len(lengths))
    assert all(min(row[3:]) <= 0.5 and max(row[3:]) < math.inf for row in rows)


def test_infinite_measurement_does_not_distort_clusters(spark, tmp_path):
    write_input_file(
        tmp_path,
        RAW_LINES,
        make_messages(
            (FLOWER_FEED, f"{length},1,1,1,a") for length in (1, 2, 3, "9" * 400)
        ),
    )
    *finite_rows, infinite_row = sorted(
        collect_rows(kmeans_clusters(spark, str(tmp_path)))
    )
    assert sorted(row[2] for row in finite_rows) == [0, 1, 2]
    assert infinite_row[2:] == (0, math.inf, math.inf, math.inf)


def test_income_predictions_beat_majority_class_baseline(spark, sample_dir):
    predictions = to_pandas(gbdt_income_prediction(spark, sample_dir))
    labelled = predictions[predictions.income_label.isin(["low", "high"])]
    baseline = labelled.income_label.value_counts(normalize=True).max()
    assert (labelled.predicted == labelled.income_label).mean() >= baseline + 0.05


def test_income_model_handles_unseen_and_null_categories_and_ignores_test_labels(
    spark, tmp_path
):
    # Synthetic data: occupation is the only predictive feature. The larger test set has inverted labels to expose leakage.
    samples = [
        ("train", "pilot", "high"),
        ("train", "clerk", "low"),
        ("train", "clerk", "?"),
    ] * 10
    samples += [("test", "pilot", "low"), ("test", "clerk", "high")] * 30 + [
        ("test", "poet", None),
        ("test", None, ""),
    ]
    records = [
        dict(zip(("file_name", "occupation", "income_label"), row), line_id=i)
        for i, row in enumerate(samples)
    ]
    write_input_file(
        tmp_path,
        CENSUS_RECORDS,
        pa.Table.from_pylist(records, to_arrow_table([], CENSUS_RECORDS.schema).schema),
    )

    result_df = IncomePrediction.over(spark, str(tmp_path), trees=3).run().result()
    *seen_preds, unseen_pred, missing_value_pred = (
        predicted for _, _, predicted in sorted(collect_rows(result_df))
    )
    assert seen_preds == ["high", "low"] * 30
    assert {unseen_pred, missing_value_pred} <= {"high", "low"}


def test_batch_click_model_ranks_live_clicks(spark, large_dir):
    predictions = to_pandas(click_logistic_regression(spark, large_dir))
    assert (
        len(predictions)
        == AD_IMPRESSIONS.load(spark, large_dir).where("feed = 'live'").count()
    )
    assert predictions.probability.between(0, 1).all()
    assert ((predictions.predicted == "1") == (predictions.probability > 0.5)).all()
    assert auc(predictions[predictions.click.isin(["0", "1"])]) > 0.6


def test_online_click_model_ranks_clicks_and_reports_exact_metrics(spark, large_dir):
    batch_model_path = ClickModel.over(spark, large_dir, score_live=False).run().output
    job = OnlineClickPrediction.over(
        spark, large_dir, batch_model=batch_model_path
    ).run()
    results = to_pandas(job.result())
    scored = results[results.scored]

    assert results.scored.mean() == pytest.approx(0.5, abs=0.02)
    assert (results.probability.notna() == results.scored).all() and (
        results.predicted.notna() == results.scored
    ).all()
    assert auc(scored) > 0.6
    metrics = (
        job.metrics.read().where("coverage = 'all'").orderBy(desc("window_end")).first()
    )
    assert (metrics.auc, metrics.accuracy) == pytest.approx(
        (auc(scored), (scored.predicted == scored.click).mean())
    )
