"""Fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from eddyline.llm.joins import BROADCAST_BYTES_SETTING
from eddyline.session import default_settings


@pytest.fixture
def nothing_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the code paths for large tables."""
    with default_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
