"""Test that queries using approximation, sampling or hashing stay within their stated error bounds."""

from __future__ import annotations

import bisect
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode
from eddyline.plans.learning.ad_features import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    NUM_FEATURES,
    ad_feature_hashing,
)
from tests.support import database


@pytest.fixture(params=["large_dir", "hostile_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_feature_hashing_distributes_categories_across_slots(spark, large_dir):
    cardinality_expr = " + ".join(
        f"count(DISTINCT {name})" for name in CATEGORICAL_COLUMNS
    )
    ((num_categories,),) = (
        database(large_dir)
        .sql(f"SELECT {cardinality_expr} FROM ad_impressions")
        .fetchall()
    )
    num_used_slots = (
        ad_feature_hashing(spark, large_dir).select(explode("slots")).distinct().count()
    )
    assert (
        0.9 * NUM_FEATURES * (1 - math.exp(-num_categories / NUM_FEATURES))
        <= num_used_slots
        <= num_categories + len(NUMERIC_COLUMNS)
    )
