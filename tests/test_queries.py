"""Test that every query with an exact result matches its SQL or row-by-row reference implementation."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from eddyline.plans import catalog
from eddyline.sources.inputs import INPUTS
from tests.support import write_input_file

QUERIES = catalog.queries()

# Together, these queries cover every type of state table.
LONG_RUNNING = [
    "cumulative_uv",
    "fraud_count_reset_alerts",
    "ftrl_weights",
    "sequence_audit",
    "word_running_totals",
]


def run_queries_concurrently(
    spark: SparkSession, request: pytest.FixtureRequest, data_dir: str
) -> dict[str, Future]:
    """Run the queries that the selected tests need from the requesting fixture and return their futures by name.

    The queries run concurrently because a single small query leaves most cores idle.
    """
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    with ThreadPoolExecutor(min(8, spark.sparkContext.defaultParallelism)) as pool:
        return {
            name: pool.submit(
                lambda query_name: QUERIES[query_name](spark, data_dir).toArrow(), name
            )
            for name in sorted(query_names)
        }


@pytest.fixture(scope="module")
def on_sample_tables(spark, request, sample_dir) -> dict[str, Future]:
    return run_queries_concurrently(spark, request, sample_dir)


@pytest.fixture(scope="module")
def on_empty_tables(spark, request, tmp_path_factory) -> dict[str, Future]:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in INPUTS:
        write_input_file(data_dir, table, [])
    return run_queries_concurrently(spark, request, str(data_dir))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_empty_tables(on_empty_tables, name):
    assert len(on_empty_tables[name].result()) == 0
