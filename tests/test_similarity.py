"""Tests that neighbours are ranked without reshuffling pair counts, and that partitioning does not affect results."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from eddyline.operators.cooccurrence import cooccurrence
from eddyline.plans.shop.similarity import rank_neighbours
from eddyline.session import materialize
from tests.support import RecordingMaterialiser, assert_same_rows, frame

SCHEMA = "user_id bigint, product_id bigint"

# User 0 has rated more products than fit in one tile. Products 0 and 1 are hot keys, rated by every user.
USER_PRODUCT_PAIRS = [(0, product) for product in range(270)] + [
    (user, product)
    for user in range(1, 200)
    for product in (0, 1, user, 250 + user % 40, 300 + user % 7)
]


def compute_expected_neighbours(max_neighbours: int | None = None) -> list[tuple]:
    users_by_product, rows = defaultdict(set), []
    for user, product in USER_PRODUCT_PAIRS:
        users_by_product[product].add(user)
    for product, users in users_by_product.items():
        neighbours = [
            (
                product,
                other_product,
                len(users & other_users),
                len(users & other_users) / math.sqrt(len(users) * len(other_users)),
            )
            for other_product, other_users in users_by_product.items()
            if other_product != product and users & other_users
        ]
        neighbours.sort(key=lambda row: (-round(row[3], 9), row[1]))
        rows += [
            (*row, rank) for rank, row in enumerate(neighbours[:max_neighbours], 1)
        ]
    return rows


def test_ranks_full_neighbour_lists_without_shuffling_every_pair(spark):
    recorder = RecordingMaterialiser()
    expected = compute_expected_neighbours()
    assert_same_rows(
        recorder(rank_neighbours(frame(spark, USER_PRODUCT_PAIRS, SCHEMA), recorder)),
        expected,
    )
    assert sum(recorder.counts("Exchange", "shuffleRecordsWritten")) < len(expected) / 5


def test_spread_branch_reads_no_files_when_no_list_is_oversized(spark):
    user_products_df = frame(
        spark, [*USER_PRODUCT_PAIRS, (None, 1), (1, None)], SCHEMA
    ).distinct()
    pair_counts_df = cooccurrence(
        user_products_df, "user_id", "product_id", both_ways=True, keep=materialize
    )
    assert pair_counts_df.filter("spread").inputFiles() == []
    assert pair_counts_df.filter("NOT spread").count() == len(
        compute_expected_neighbours()
    )


@pytest.mark.parametrize("length", [None, 3])
def test_oversized_lists_are_split_across_tasks_and_preserve_ranks(
    spark, sliced, monkeypatch, length
):
    monkeypatch.setattr("eddyline.operators.cooccurrence._MAX_SHARE_OF_A_TASK", 0.0005)
    ratings_df = frame(spark, USER_PRODUCT_PAIRS, SCHEMA)
    pair_counts_df = cooccurrence(
        ratings_df.distinct(), "user_id", "product_id", both_ways=True
    )
    assert_same_rows(
        pair_counts_df.filter("spread").select("low.item").distinct(), [(0,), (1,)]
    )
    assert_same_rows(
        rank_neighbours(ratings_df, materialize, length),
        compute_expected_neighbours(length),
    )
