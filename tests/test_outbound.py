"""Test jobs that call external systems for lookups, delivery and publishing."""

from __future__ import annotations

import asyncio
import json
import os
import time

import pytest
from pyspark.sql import DataFrame, SparkSession

from eddyline.functions.time import MILLISECOND
from eddyline.kernels.calls import Retry
from eddyline.operators.calls import deliver, enrich
from eddyline.plans.orders.outbound import buffered_delivery
from eddyline.session import shuffle_width
from tests.support import assert_same_rows, collect_rows


def keys(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(count, numPartitions=1)


def test_lookups_run_concurrently_up_to_capacity(spark):
    in_flight_keys = set()

    async def count_in_flight_calls(key: int) -> int:
        in_flight_keys.add(key)
        await asyncio.sleep(0.01)
        count = len(in_flight_keys)
        in_flight_keys.remove(key)
        return count

    results = collect_rows(
        enrich(keys(spark, 50), "id", count_in_flight_calls, "calls int", capacity=7)
    )
    assert max(calls for _, calls in results) == 7


@pytest.mark.parametrize(("ordered", "first_id"), [(True, 0), (False, 1)])
def test_lookups_preserve_input_order_only_in_ordered_mode(spark, ordered, first_id):
    def lookup_with_delay(key: int) -> str:
        time.sleep(0.5 if key == 0 else 0)
        return f"answer {key}"

    results = collect_rows(
        enrich(keys(spark, 2), "id", lookup_with_delay, ordered=ordered)
    )
    assert results[0][0] == first_id
    assert sorted(results) == [(0, "answer 0"), (1, "answer 1")]


def test_lookup_timeout_fails_the_query(spark):
    with pytest.raises(Exception, match="TimeoutError"):
        collect_rows(
            enrich(
                keys(spark, 3),
                "id",
                lambda key: time.sleep(key),
                timeout=200 * MILLISECOND,
            )
        )


def test_failed_batch_is_retried_with_same_delivery_id(spark):
    failed_ids = set()

    def fail_once(delivery_id: str, messages: list[str]) -> str:
        if delivery_id not in failed_ids:
            failed_ids.add(delivery_id)
            raise ConnectionError("busy")
        return ",".join(messages)

    deliveries = collect_rows(
        deliver(keys(spark, 90), fail_once, group_size=4, retry=Retry(2, pause=0))
    )
    received_ids = [
        message["id"]
        for _, _, receipt in deliveries
        for message in json.loads(f"[{receipt}]")
    ]
    assert sorted(received_ids) == list(range(90))
    assert_same_rows(
        deliver(keys(spark, 90).repartition(3), fail_once, 4, Retry(2, pause=0)),
        deliveries,
    )


def test_query_fails_when_delivery_retries_are_exhausted(spark):
    def always_fail(delivery_id: str, messages: list[str]) -> None:
        raise ConnectionError("still busy")

    with pytest.raises(Exception, match="still busy"):
        collect_rows(deliver(keys(spark, 1), always_fail, retry=Retry(3, pause=0)))


def test_delivery_batches_are_full_except_at_end_of_task(spark, sample_dir):
    batches = collect_rows(
        buffered_delivery(spark, sample_dir)
        .select("delivery_id", "group_size")
        .distinct()
    )
    assert max(size for _, size in batches) == 100
    assert sum(size < 100 for _, size in batches) <= shuffle_width(spark)
