"""Example-based tests for the jobs, covering side outputs and intermediate results between input batches."""

from __future__ import annotations

import dataclasses
import itertools
import json
import math
import struct
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eddyline.functions.time import MINUTE, SECOND
from eddyline.job import Job
from eddyline.operators.routing import Route
from eddyline.plans.fraud.screening import PaymentScreening
from eddyline.plans.learning.flowers import FLOWER_FEED, FlowerTableCopy
from eddyline.plans.orders.documents import OrderExport
from eddyline.plans.orders.joins import WindowJoin
from eddyline.plans.orders.matching import PaymentMatcher
from eddyline.plans.shop.details import ProductDetailLookup, find_product
from eddyline.plans.shop.rankings import TrendingProducts
from eddyline.plans.shop.ratings import RatingFileLoad
from eddyline.plans.shop.recommendations import OnlineRecommender
from eddyline.plans.shop.similarity import ItemSimilarity
from eddyline.plans.telemetry.cars import CarTopSpeeds
from eddyline.plans.telemetry.closing import SessionCloser
from eddyline.plans.telemetry.counts import (
    ClockWindowCounts,
    TrailingCounts,
    TumblingCounts,
)
from eddyline.plans.telemetry.lateness import LateEventRouter, LatenessUpdates
from eddyline.plans.telemetry.machines import EVENT_TYPES, ProtocolMonitor
from eddyline.plans.telemetry.payloads import EventRouter
from eddyline.plans.telemetry.probes import ProbeScores
from eddyline.plans.traffic.items import LiveItemCounts, get_item_count
from eddyline.plans.traffic.purchases import CATEGORY_NAMES, CategoryBuys, HourlyBuys
from eddyline.plans.traffic.visitors import TrafficDashboard
from eddyline.sources.inputs import CATEGORY_DIM, RATINGS, USER_BEHAVIOR
from eddyline.sources.tables import ExportTable, KeyedTable
from tests.restarts import crash_after_partial_write
from tests.support import (
    make_messages,
    assert_same_rows,
    at,
    list_data_files,
    write_input_file,
    running,
    read_text_lines,
)


class JobHarness:
    """Run a job against a directory that the test populates one batch at a time."""

    def __init__(
        self, spark: SparkSession, data_dir: Path, job_type: type[Job], **options
    ):
        self.folder = data_dir
        self.job = job_type.over(spark, str(data_dir), **options)

    def deliver(self, rows: Iterable[Sequence]) -> Job:
        """Write ``rows`` to the job's source and restart the job from its checkpoint."""
        write_input_file(self.folder, self.job.reads, rows)
        return dataclasses.replace(self.job).run()


@pytest.fixture
def scenario(spark, tmp_path) -> Callable[..., JobHarness]:
    return partial(JobHarness, spark, tmp_path)


def sender_events(*seconds: float, since: int = 0) -> list[tuple]:
    return make_messages(((1, "main", at(second), 1, "") for second in seconds), since)


def get_current_export_dirs(table: ExportTable) -> list[str]:
    """Return the export directories listed in ``_CURRENT``, as an external reader would resolve them."""
    root = Path(table.folder.location)
    return [str(root / name) for name in (root / "_CURRENT").read_text().split()]


def test_dashboard_pushes_each_result_and_retries_a_failed_write(scenario, monkeypatch):
    original_write = KeyedTable.write
    failures = [OSError("planned failure")]

    def flaky_write(*args) -> None:
        if failures:
            raise failures.pop()
        original_write(*args)

    monkeypatch.setattr(KeyedTable, "write", flaky_write)
    harness = scenario(
        TrafficDashboard,
        size=5 * SECOND,
        slide=5 * SECOND,
        receiver=lambda _, messages: messages[0],
    )
    harness.deliver(
        make_messages([("page_events", '{"userId": 1}'), ("page_events", "[]")])
    )
    job = harness.deliver(
        make_messages(
            [("page_events", '{"userId": "1"}'), ("page_events", "{}")], since=2
        )
    )

    assert not failures
    assert_same_rows(job.result(), [(at(0), at(5), 3, 1)])
    assert [json.loads(line)["pv"] for line in read_text_lines(job.updates)] == [1, 3]
    assert_same_rows(
        job.deliveries.read().select("receipt"), zip(read_text_lines(job.updates))
    )
    assert_same_rows(job.rejected.read().select("line"), [("[]",)])


def test_hourly_window_is_appended_once_watermark_closes_it(scenario):
    harness = scenario(HourlyBuys)
    job = harness.deliver(
        make_messages([(1, 1, 1, "buy", at(10)), (1, 1, 1, "pv", at(3604.998))])
    )
    assert_same_rows(job.closed_hours.read(), [])

    late_rows = [
        (1, 1, 1, "buy", at(20)),
        (1, 1, 1, "pv", at(3604.999)),
        (1, 1, 1, "buy", at(30)),
    ]
    job = harness.deliver(make_messages(late_rows, since=2))
    assert_same_rows(job.closed_hours.read(), [(at(0), 0, 2)])
    assert_same_rows(job.open_hours.read(), [])


def test_running_job_picks_up_dimension_changes(scenario, tmp_path):
    buy_event = (1, 1, 40, "buy", None)
    write_input_file(tmp_path, CATEGORY_DIM, [(41, 1)])
    write_input_file(tmp_path, USER_BEHAVIOR, make_messages([buy_event]))
    job = scenario(CategoryBuys).job
    with running(job) as process_available:
        process_available()
        write_input_file(tmp_path, CATEGORY_DIM, [(40, 8)])
        write_input_file(
            tmp_path, USER_BEHAVIOR, make_messages([buy_event, buy_event], since=1)
        )
        process_available()
    assert_same_rows(job.result(), [(CATEGORY_NAMES[0], 1), (CATEGORY_NAMES[8], 2)])


def test_item_counts_are_queryable_while_job_runs(spark, scenario, tmp_path):
    write_input_file(
        tmp_path,
        USER_BEHAVIOR,
        make_messages((1, item, 1, "pv", None) for item in (5, 5, 6)),
    )
    job = scenario(LiveItemCounts).job
    with running(job) as process_available:
        process_available()
        assert [get_item_count(spark, job.output, item) for item in (5, 6, 7)] == [
            2,
            1,
            None,
        ]
        write_input_file(
            tmp_path, USER_BEHAVIOR, make_messages([(1, 6, 1, "buy", None)], since=3)
        )
        process_available()
        assert [get_item_count(spark, job.output, item) for item in (5, 6, 7)] == [
            2,
            2,
            None,
        ]


def test_late_events_update_window_until_allowed_lateness_expires(scenario):
    harness = scenario(LatenessUpdates)
    assert_same_rows(harness.deliver(sender_events(2)).firings.read(), [])

    job = harness.deliver(sender_events(3, 1, 4, 1, 5, 1, since=1))
    assert_same_rows(
        job.firings.read(), [(1, at(0), 0, 1), (1, at(0), 1, 2), (1, at(0), 2, 3)]
    )
    assert_same_rows(job.diverted.read(), [(6, 1, at(1), at(3), at(5))])


def test_each_event_is_routed_to_either_on_time_or_late_output(scenario):
    harness = scenario(LateEventRouter)
    harness.deliver(sender_events(4))
    job = harness.deliver(sender_events(3, 2.999, since=1))
    assert_same_rows(job.on_time.read().select("msg_id"), [(0,), (1,)])
    assert_same_rows(job.late.read().select("msg_id"), [(2,)])


def test_trailing_counts_retain_history_for_late_events(scenario):
    harness = scenario(TrailingCounts)
    harness.deliver(sender_events(0, 1))
    harness.deliver(sender_events(100, since=100))
    job = harness.deliver(sender_events(101, 2, since=101))
    assert_same_rows(
        job.result().select("msg_id", "trailing_count"),
        [(0, 1), (1, 2), (100, 1), (101, 2), (102, 3)],
    )


def test_window_is_emitted_at_its_last_millisecond_and_updated_by_late_events(scenario):
    window_last_ms = int(at(10).timestamp()) * 1000 - 1
    harness = scenario(ClockWindowCounts, clocks=("event",))
    assert_same_rows(harness.deliver(sender_events(1, 9.998)).emitted.read(), [])
    assert_same_rows(
        harness.deliver(sender_events(9.999, since=2)).emitted.read(),
        [("event", 1, window_last_ms, 3)],
    )
    job = harness.deliver(sender_events(12, 2, since=3))
    assert_same_rows(job.emitted.written(2), [("event", 1, window_last_ms, 4)])
    assert_same_rows(
        job.result(),
        [("event", 1, window_last_ms, 4), ("event", 1, window_last_ms + 10_000, 1)],
    )


def test_session_extends_backwards_and_closes_when_another_key_advances_watermark(
    scenario,
):
    harness = scenario(SessionCloser, gap=3 * SECOND)
    job = harness.deliver(sender_events(20, 14, 17, 14, 23))
    assert_same_rows(job.closed_sessions.read(), [])

    job = harness.deliver(
        [(5, at(5), 2, "main", at(26), 1, ""), *sender_events(23, 24, since=6)]
    )
    assert_same_rows(job.closed_sessions.read(), [(1, at(14), at(26), 4, 5)])
    assert_same_rows(
        job.open_sessions.read().select("event_key", "session_start"),
        [(1, at(24)), (2, at(26))],
    )


def test_small_batch_writes_state_only_for_updated_keys(scenario):
    harness = scenario(CarTopSpeeds)
    harness.deliver(
        make_messages(("cars", f"({car_id},50,0,1000)") for car_id in range(100))
    )
    job = harness.deliver(make_messages([("cars", "(7,40,60,2000)")], since=100))
    assert_same_rows(job.recent.written(1).select("car_id"), [(7,)])
    assert_same_rows(job.result(), [(100, 7, 50, 0.0, 1000)])


def test_custom_routes_are_written_to_separate_partitions(scenario):
    routes = (Route("early", 0, "msg_id < 1"), Route("middle", 3, "msg_id < 3"))
    job = scenario(EventRouter, routes=routes).deliver(sender_events(0, 0, 0, 0))
    assert_same_rows(
        job.select("middle").select("msg_id", "output_number"), [(1, 3), (2, 3)]
    )
    assert {file.parent.name for file in list_data_files(job.routed)} == {
        "output_number=0",
        "output_number=3",
    }


def test_steady_sender_scores_one_and_reports_are_partitioned_by_score(spark, scenario):
    main_events = [(1, "main", at(tick / 10), tick, "") for tick in range(300)]
    probe_events = [(1, "probe", at(second), 0, "") for second in (10, 30, 39.999, 40)]
    harness = scenario(ProbeScores)
    job = harness.deliver(make_messages(main_events + probe_events))
    assert_same_rows(job.result(), [(at(0), 99), (at(20), 2)])
    assert {path.name for path in Path(job.report.location).glob("c*")} == {
        "correct=99",
        "correct=2",
    }

    next_batch = [
        (2, "main", at(41), 0, ""),
        (2, "probe", at(50), 0, ""),
        (1, "probe", at(11), 0, ""),
    ]
    write_input_file(harness.folder, job.reads, make_messages(next_batch, since=400))
    crash_after_partial_write(job)
    report_df = spark.read.csv(
        harness.deliver([]).report.location, "window_start timestamp, revision int"
    )
    assert_same_rows(
        report_df, [(at(0), 0, 99), (at(20), 0, 2), (at(40), 0, 99), (at(0), 1, 198)]
    )
    assert_same_rows(job.result(), [(at(0), 198), (at(20), 2), (at(40), 99)])


def test_invalid_transition_leaves_state_unchanged(scenario):
    records = [
        (struct.pack("<ii", 0x0A000001, EVENT_TYPES.index(event)),)
        for event in "agbegb"
    ]
    harness = scenario(ProtocolMonitor)
    harness.deliver(make_messages(records[:3]))
    job = harness.deliver(make_messages(records[3:], since=3))
    assert read_text_lines(job.alerts) == ["1,10.0.0.1,W,g", "5,10.0.0.1,Initial,b"]


def test_recent_top_speed_is_emitted_after_more_than_fifty_metres(scenario):
    readings = [
        "(1,90,0,0)",
        "(1,70,20,1000)",
        "(1,70,50,2000)",
        "(1,60,50.5,10000)",
        "(1,99,100.5,11000)",
    ]
    job = scenario(CarTopSpeeds).deliver(
        make_messages(("cars", line) for line in readings)
    )
    assert read_text_lines(job.top_speeds) == ["3,1,70,20.0,1000"]


@pytest.mark.parametrize(
    ("contiguity", "payments"), [("any", [2, 3]), ("first", [2]), ("next", [])]
)
def test_contiguity_determines_which_payments_match(scenario, contiguity, payments):
    events = [
        (i, at(0), 1, 9, action, "", 1, None)
        for i, action in enumerate(["order", "edit", "pay", "pay"])
    ]
    job = scenario(PaymentMatcher, contiguity=contiguity).deliver(events)
    assert_same_rows(job.result().select("pay_msg_id"), zip(payments))


def test_tiled_window_join_emits_each_pair_once(scenario):
    events = [
        (i, at(1), 1, 9, "order" if i < 6 else "pay", "", 1, None) for i in range(8)
    ]
    job = scenario(WindowJoin, tile_rows=1).deliver(events)
    assert_same_rows(
        job.result().select("order_msg_id", "pay_msg_id"),
        itertools.product(range(6), (6, 7)),
    )


def test_tumbling_counts_include_late_events(scenario):
    harness = scenario(TumblingCounts)
    harness.deliver(sender_events(1, 100))
    harness.deliver(sender_events(101, since=2))
    job = harness.deliver(sender_events(2, 95, since=3))
    assert_same_rows(
        job.result().select("window_start", "event_count"),
        [(at(0), 2), (at(90), 1), (at(100), 2)],
    )


def test_same_order_option_requires_matching_order_id(scenario):
    events = make_messages(
        (1, order_id, action, "", 1, None)
        for order_id, action in [(9, "order"), (8, "pay"), (9, "pay")]
    )
    job = scenario(PaymentMatcher, contiguity="first", same_order=True).deliver(events)
    assert_same_rows(job.result().select("order_msg_id", "pay_msg_id"), [(0, 2)])


def test_order_times_out_without_further_events_from_its_user(scenario):
    harness = scenario(PaymentMatcher)
    job = harness.deliver(make_messages([(1, 9, "order", "", 1, None)]))
    assert_same_rows(job.timeouts.read(), [])
    assert_same_rows(job.waiting.read(), [(0, 1, 9, at(3))])

    job = harness.deliver(make_messages([(2, 8, "edit", "", 1, None)], since=3))
    assert_same_rows(job.timeouts.read(), [(0, 1, 9, at(3))])
    assert_same_rows(job.waiting.read(), [])


def test_export_from_new_checkpoint_replaces_previous_export(spark, scenario, tmp_path):
    document = json.dumps(
        {"transactionId": "a|b", "orderItems": {"orderItemId": "i", "price": "2.5"}}
    )
    job = scenario(OrderExport).deliver(
        make_messages([("order_docs", document), ("order_docs", '{"orderItems": {}}')])
    )
    new_job = dataclasses.replace(job, checkpoint=str(tmp_path / "fresh")).run()
    assert read_text_lines(new_job.export) == ['"a|b"|||2.50']
    assert spark.read.text(get_current_export_dirs(new_job.export)).count() == 1
    assert_same_rows(new_job.rejected.read().select("msg_id"), [(1,)])


def test_static_rules_are_validated_before_stream_starts(scenario):
    with pytest.raises(ValueError, match="branchId"):
        scenario(
            PaymentScreening, rules=("1,(active),(branchId),(COUNT),(sum),(>),(1),1",)
        ).deliver([])


def test_trending_lists_are_published_when_their_window_closes(scenario):
    def make_ratings(*product_times: tuple[int, int]) -> list[tuple]:
        return [
            (1, product, Decimal(3), int(at(second).timestamp()))
            for product, second in product_times
        ]

    harness = scenario(TrendingProducts, size=2 * MINUTE, length=2)
    job = harness.deliver(
        make_messages(make_ratings((8, 0), (9, 10), (9, 20), (7, 30)))
    )
    assert_same_rows(job.lists.read(), [])

    job = harness.deliver(
        make_messages(make_ratings((8, 60), (8, 59), (6, 120)), since=4)
    )
    latest_ranking = [(at(120), 0, 8, 3), (at(120), 1, 9, 2)]
    assert_same_rows(
        job.lists.read(), [(at(60), 0, 9, 2), (at(60), 1, 7, 1), *latest_ranking]
    )
    assert_same_rows(job.newest.read(), latest_ranking)


def test_new_rating_replaces_user_recommendations(spark, scenario, tmp_path):
    write_input_file(
        tmp_path / "past",
        RATINGS,
        make_messages([(1, 10, Decimal(5), 0), (1, 20, Decimal(5), 0)]),
    )
    harness = scenario(
        OnlineRecommender,
        similarities=ItemSimilarity.over(spark, tmp_path / "past").run().output,
    )
    job = harness.deliver(make_messages([(2, 10, Decimal(4), 0)]))
    assert_same_rows(job.result(), [(2, 20, 4 + math.log(2), 1)])
    high_threshold_job = OnlineRecommender.over(
        spark, tmp_path, similarities=job.similarities, min_similarity=1.0
    )
    assert_same_rows(high_threshold_job.run().result(), [(2, 20, 0.0, 1)])

    job = harness.deliver(
        make_messages([(2, 20, Decimal(1), 0), (2, 20, Decimal(2), 0)], since=1)
    )
    assert_same_rows(job.result(), [])
    assert_same_rows(job.interactions.read(), [(2, 10, 1), (2, 20, 2)])
    assert_same_rows(job.store.read().select("product_id", "score"), [(10, 4), (20, 2)])


def test_rating_file_load_is_idempotent(scenario):
    harness = scenario(RatingFileLoad)
    harness.deliver(
        make_messages(
            ("rating_csv", line)
            for line in ("1,2,3.5,9", "1,2,4,9", "userId,productId,score,time")
        )
    )
    job = harness.deliver([])
    assert_same_rows(job.result(), [(1, 2, 9, 4.0, 2)])
    assert_same_rows(job.product_users.read(), [(2, 1, 2)])
    assert_same_rows(job.rejected.read().select("msg_id"), [(2,)])


def test_table_copy_is_idempotent(spark, scenario, tmp_path, caplog):
    harness = scenario(FlowerTableCopy, copy_output=str(tmp_path / "elsewhere"))
    harness.deliver(make_messages([(FLOWER_FEED, "1,2,3,4,marsh")] * 12))
    caplog.clear()
    with caplog.at_level("INFO", "eddyline"):
        job = harness.deliver([])
    assert_same_rows(job.result(), [(1.0, 2.0, 3.0, 4.0, "marsh")] * 12)
    assert [
        spark.read.parquet(*get_current_export_dirs(table)).count()
        for table in (job.table, job.copy)
    ] == [12, 12]
    assert all(
        file.is_relative_to(tmp_path / "elsewhere")
        for file in list_data_files(job.copy)
    )
    assert caplog.text.count("marsh") == 10


def test_product_lookup_reads_only_one_partition(spark, scenario, tmp_path):
    write_input_file(tmp_path, USER_BEHAVIOR, [])
    products = [
        (7, None, "a", "", ""),
        (7, "lamp", None, "", ""),
        *((i, f"p{i}", "", "", "") for i in range(300)),
    ]
    job = scenario(ProductDetailLookup).deliver(products)
    assert_same_rows(find_product(spark, job.output, 2**40), [])
    # Corrupt the other partitions to verify that the lookup does not read them.
    target_partition = (
        f"bucket={job.entries.read().filter('product_id = 7').first().bucket}"
    )
    for file in list_data_files(job.entries):
        if file.parent.name != target_partition:
            file.write_bytes(b"spoilt")
    assert_same_rows(find_product(spark, job.output, 7), [products[1]])
