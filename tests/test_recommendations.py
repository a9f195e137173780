"""Tests that recommendations scan and shuffle only the ratings and stored neighbours they may need."""

from __future__ import annotations

import math
from decimal import Decimal
from types import SimpleNamespace

import pytest

from eddyline.plans.shop.rankings import get_current_trending
from eddyline.plans.shop.recommendations import (
    RecommendationFeed,
    CandidateSearch,
    recommend,
)
from eddyline.plans.shop.similarity import ItemSimilarity
from eddyline.session import default_settings, materialize
from eddyline.sources.inputs import PRODUCTS, RATINGS
from tests.support import (
    RecordingMaterialiser,
    make_messages,
    assert_same_rows,
    frame,
    write_input_file,
)

NEIGHBOUR_PAIR_COUNT = 300 * 299
USER_2_TOP_RECOMMENDATIONS = [
    (2, 60 + n, 4 / math.sqrt(2) + math.log(61), n + 1) for n in range(10)
]
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "2k"}


@pytest.fixture
def similarity(spark, tmp_path) -> ItemSimilarity:
    """Run ItemSimilarity where user 1 rated all 300 products and user 2 rated 60, which are mutual top neighbours."""
    ratings = [
        (user, product, Decimal(4), 0)
        for user, count in ((1, 300), (2, 60))
        for product in range(count)
    ]
    write_input_file(tmp_path, RATINGS, make_messages(ratings))
    return ItemSimilarity.over(spark, tmp_path).run()


def test_finds_low_ranked_candidates_without_shuffling_all_neighbours(
    spark, similarity
):
    recorder = RecordingMaterialiser()
    with default_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_same_rows(
            recorder(
                recommend(similarity.read_source(), similarity.result(), recorder)
            ),
            USER_2_TOP_RECOMMENDATIONS,
        )
    assert (
        sum(recorder.counts("Exchange", "shuffleRecordsWritten")) < NEIGHBOUR_PAIR_COUNT
    )


def test_feed_does_not_shuffle_all_neighbours(spark, similarity, tmp_path):
    write_input_file(tmp_path, PRODUCTS, [(60, "lamp", None, None, None)])
    job = RecommendationFeed.over(spark, tmp_path, similarities=similarity.output)
    recorder = RecordingMaterialiser()
    with default_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        job.process(
            SimpleNamespace(
                keep=recorder, write=lambda table, df: table.write(recorder(df))
            )
        )
    personal_df = job.result().filter("list_name = 'personal'")
    assert_same_rows(
        personal_df.select("owner_id", "product_id", "metric", "place"),
        USER_2_TOP_RECOMMENDATIONS,
    )
    assert (
        sum(recorder.counts("Exchange", "shuffleRecordsWritten")) < NEIGHBOUR_PAIR_COUNT
    )


def test_feed_scans_full_neighbour_lists_only_twice(spark, similarity, tmp_path):
    write_input_file(tmp_path, PRODUCTS, [])
    job = RecommendationFeed.over(spark, tmp_path, similarities=similarity.output)
    recorder = RecordingMaterialiser()
    job.process(
        SimpleNamespace(
            keep=recorder, write=lambda table, df: table.write(recorder(df))
        )
    )
    assert job.result().filter("list_name = 'similar'").count() == 300 * 10
    assert (
        NEIGHBOUR_PAIR_COUNT
        < sum(recorder.counts("Scan parquet ", "numOutputRows"))
        < 2.5 * NEIGHBOUR_PAIR_COUNT
    )


def test_searches_over_broadcast_limit_reach_required_depth(similarity, monkeypatch):
    monkeypatch.setattr("eddyline.plans.shop.recommendations._MAX_BROADCAST_DEPTHS", 1)
    assert_same_rows(
        recommend(similarity.read_source(), similarity.result(), materialize),
        USER_2_TOP_RECOMMENDATIONS,
    )


def test_empty_search_keeps_top_neighbours_of_every_product(similarity):
    searches = CandidateSearch.plan(
        similarity.read_source().limit(0), similarity.result(), materialize, length=3
    )
    assert_same_rows(
        searches.nearest.groupBy("place").count(), [(rank, 300) for rank in (1, 2, 3)]
    )


def test_trending_does_not_shuffle_ratings_older_than_its_window(spark):
    ratings = make_messages((1, hour, Decimal(4), hour * 3600) for hour in range(1000))
    recorder = RecordingMaterialiser()
    trending_df = get_current_trending(
        frame(spark, ratings, RATINGS.schema), SimpleNamespace(keep=recorder), 10
    )
    assert_same_rows(recorder(trending_df), [(998 * 60, 998, 1, 0)])
    assert sum(recorder.counts("Exchange", "shuffleRecordsWritten")) < 10


@pytest.mark.parametrize("copies", [1, 2])
@pytest.mark.parametrize(
    ("rated", "window", "counted"),
    [
        pytest.param([], None, [], id="no ratings"),
        pytest.param([(1, 100), (2, 100)], None, [], id="no closed window"),
        pytest.param([(1, 100), (2, 99)], None, [], id="only late ratings"),
        pytest.param(
            [(1, 39), (2, 40), (3, 99), (4, 100), (5, 99)],
            40,
            [2, 3],
            id="bounds of the window",
        ),
        pytest.param(
            [(1, 9), (2, 10), (3, 9000), (4, 10), (5, 8999)],
            10,
            [2],
            id="a leap in time",
        ),
        pytest.param(
            [(1, -61), (2, -60), (None, 70), (3, None), (4, 0)],
            -60,
            [2],
            id="nulls and negative times",
        ),
    ],
)
def test_trending_uses_latest_closed_window_with_on_time_ratings(
    spark, rated, window, counted, copies
):
    ratings = (
        make_messages(
            (1, product, Decimal(4), minute and minute * 60)
            for product, minute in rated
        )
        * copies
    )
    trending_df = get_current_trending(
        frame(spark, ratings, RATINGS.schema), SimpleNamespace(keep=materialize), 10
    )
    assert_same_rows(
        trending_df,
        [(window, product, copies, rank) for rank, product in enumerate(counted)],
    )
