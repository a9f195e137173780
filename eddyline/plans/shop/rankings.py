"""Product rankings: all-time, monthly and trending. Ties are always broken by ascending product id."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    timestamp_seconds,
)

from eddyline.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    SlidingWindows,
    format_year_month,
)
from eddyline.job import BatchJob, Output, Work
from eddyline.operators.ranking import top_k
from eddyline.operators.scan import row_count, scan, with_watermark
from eddyline.operators.windows import sliding_top_k
from eddyline.plans.shop.ratings import deduplicate_ratings
from eddyline.sources.inputs import ARRIVAL_ORDER_COLUMNS, RATINGS
from eddyline.sources.tables import AppendTable, SnapshotTable
from eddyline.streaming.job import MicroBatch, State
from eddyline.streaming.watermark import ClockedJob

TRENDING_WINDOWS = SlidingWindows(HOUR, MINUTE)

_RANKING_SCHEMA = (
    "list_name string, list_period string, product_id bigint, metric double, place int"
)
_TRENDING_SCHEMA = (
    "window_end timestamp, place int, product_id bigint, rating_count bigint"
)


def aggregate_monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Return the count and score sum of the deduplicated ratings per UTC month and product."""
    month = format_year_month(timestamp_seconds("rated_at")).alias("list_period")
    grouped = deduplicate_ratings(ratings).groupBy(month, "product_id")
    return grouped.agg(count("*").alias("ratings"), F.sum("score").alias("score_sum"))


def rank_products_all_time(monthly_totals: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products by rating count (``hot``) and by mean score (``good``)."""
    # Scaled by 10, score sums are integers and cast to double exactly, so equal means produce equal metrics.
    product_stats = monthly_totals.groupBy("product_id").agg(
        expr("double(sum(ratings)) AS hot"),
        expr("double(sum(score_sum) * 10) / (sum(ratings) * 10) AS good"),
    )
    metrics = product_stats.unpivot(
        "product_id", ["hot", "good"], "list_name", "metric"
    )
    return top_k(metrics, ["list_name"], ["metric DESC", "product_id"], k).withColumn(
        "list_period", lit("all")
    )


def rank_products_by_month(monthly_totals: DataFrame) -> DataFrame:
    """Rank all products within each month by descending rating count."""
    products = monthly_totals.selectExpr(
        "list_period", "product_id", "-ratings AS fewer_ratings"
    )
    ranked = scan(
        products, ["list_period"], ["fewer_ratings", "product_id"], place=row_count()
    )
    return ranked.selectExpr("*", "'monthly' AS list_name", "-fewer_ratings AS metric")


@dataclass(kw_only=True)
class ProductStatistics(BatchJob):
    """Compute the offline rankings: most rated products, best rated products, and most rated per month.

    ``hot`` and ``good`` are keyed by product, and ``monthly`` by month and product. Each run overwrites them, so
    a product that drops out of a ranking leaves no stale row.
    """

    reads = RATINGS
    hot = Output(SnapshotTable, _RANKING_SCHEMA)
    good = Output(SnapshotTable, _RANKING_SCHEMA)
    monthly = Output(SnapshotTable, _RANKING_SCHEMA)

    length: int = 100

    def process(self, ctx: Work) -> None:
        monthly_totals = ctx.keep(aggregate_monthly_ratings(self.read_source()))
        rankings = ctx.keep(rank_products_all_time(monthly_totals, self.length))
        ctx.write(self.hot, rankings.filter("list_name = 'hot'"))
        ctx.write(self.good, rankings.filter("list_name = 'good'"))
        ctx.write(self.monthly, rank_products_by_month(monthly_totals))

    def result(self) -> DataFrame:
        return self.hot.read().union(self.good.read()).union(self.monthly.read())


def prepare_timestamped_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with nulls and convert the event time to the timestamp column ``rated``."""
    return ratings.dropna().selectExpr(
        "msg_id", "arrived_at", "product_id", "timestamp_seconds(rated_at) AS rated"
    )


def assign_open_windows(watermarked: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Assign each rating the span of its windows that the watermark had not closed when it arrived."""
    first = windows.first(greatest("rated", "watermark"))
    last = windows.last("rated")
    spans = watermarked.select(
        first.alias("first"),
        last.alias("last"),
        "product_id",
        expr("1L AS rating_count"),
    )
    return spans.filter("first <= last")


def rank_latest_closed_window(
    spans: DataFrame, first_open: Column, k: int
) -> DataFrame:
    """Return the top ``k`` products in the latest non-empty window before ``first_open``."""
    closed_spans = spans.filter(col("first") < first_open)
    window_index = lit(
        closed_spans.agg(F.max(least("last", first_open - 1))).first()[0]
    ).cast("bigint")
    counts = (
        closed_spans.filter(window_index.between(col("first"), col("last")))
        .groupBy(least("last", window_index).alias("window"), "product_id")
        .agg(F.sum("rating_count").alias("rating_count"))
    )
    return top_k(
        counts, ["window"], ["rating_count DESC", "product_id"], k, first_place=0
    )


def _find_latest_closed_window(
    ratings: DataFrame, windows: SlidingWindows
) -> int | None:
    """Return the index of the latest closed window with an on-time rating, or ``None`` if there is none."""
    by_span = ratings.groupBy(
        windows.first("rated").alias("first"), windows.last("rated").alias("last")
    )
    first_arrivals = by_span.agg(F.min(struct(*ARRIVAL_ORDER_COLUMNS)).alias("arrival"))
    # The latest span's first rating closes all earlier windows, so only ratings that arrived before it count in them.
    latest_span = first_arrivals.orderBy(desc("first"), "arrival").limit(1)
    cutoff = latest_span.selectExpr("first AS first_open", "arrival AS closed")
    on_time_spans = first_arrivals.join(broadcast(cutoff), expr("arrival < closed"))
    return on_time_spans.selectExpr("max(least(last, first_open - 1))").first()[0]


def get_current_trending(ratings: DataFrame, ctx: Work, k: int) -> DataFrame:
    """Return the latest ranking that ``TrendingProducts`` would have emitted for these ratings.

    Ratings that predate its window are filtered out before watermarking: they neither count nor make others late.
    """
    window = lit(
        _find_latest_closed_window(
            prepare_timestamped_ratings(ratings), TRENDING_WINDOWS
        )
    ).cast("bigint")
    start_seconds = window * (TRENDING_WINDOWS.slide // SECOND)
    recent_ratings = ctx.keep(
        prepare_timestamped_ratings(ratings.filter(col("rated_at") >= start_seconds))
    )
    spans = ctx.keep(
        assign_open_windows(with_watermark(recent_ratings, "rated"), TRENDING_WINDOWS)
    )
    return rank_latest_closed_window(spans, window + 1, k)


@dataclass(kw_only=True)
class TrendingProducts(ClockedJob):
    """Emit the most rated products of each sliding window once, when the watermark closes it.

    ``newest`` holds the ranking of the latest closed window, one row per rank.
    """

    reads = RATINGS
    lists = Output(AppendTable, _TRENDING_SCHEMA)
    newest = Output(SnapshotTable, _TRENDING_SCHEMA)
    open_spans = State(
        SnapshotTable,
        "first bigint, last bigint, product_id bigint, rating_count bigint",
    )

    size: timedelta = TRENDING_WINDOWS.size
    slide: timedelta = TRENDING_WINDOWS.slide
    length: int = 10

    @property
    def windows(self) -> SlidingWindows:
        """The sliding windows over which products are ranked."""
        return SlidingWindows(self.size, self.slide)

    def stream(self) -> DataFrame:
        return prepare_timestamped_ratings(self.source_stream())

    def process(self, batch: MicroBatch) -> None:
        ratings = batch.rows
        clock = self.advance(batch, ratings, "rated")
        spans = batch.keep(
            assign_open_windows(clock.stamp(ratings), self.windows).union(
                batch.previous(self.open_spans)
            )
        )
        first_open = self.windows.first(clock.after)

        open_spans = spans.filter(col("last") >= first_open).withColumn(
            "first", greatest("first", first_open)
        )
        merged = open_spans.groupBy("first", "last", "product_id").agg(
            F.sum("rating_count").alias("rating_count")
        )
        batch.write(self.open_spans, merged)
        emitted = batch.store(
            self.lists,
            self._rank(spans.withColumn("last", least("last", first_open - 1))),
        )
        latest_rows = (
            emitted.union(batch.previous(self.newest))
            .orderBy(desc("window_end"))
            .limit(self.length)
        )
        is_newest_sql = "window_end = max(window_end) OVER () AS is_newest"
        batch.write(
            self.newest, latest_rows.selectExpr("*", is_newest_sql).filter("is_newest")
        )

    def _rank(self, spans: DataFrame) -> DataFrame:
        ranked = sliding_top_k(spans, "product_id", "rating_count", self.length)
        return ranked.select(
            self.windows.end("window").alias("window_end"),
            "place",
            "product_id",
            "rating_count",
        )

    def result(self) -> DataFrame:
        return self.lists.read().union(self._rank(self.open_spans.read()))


def product_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 products by rating count and by mean score, plus monthly rankings by rating count.

    A corrected rating overwrites the original. A single rating is enough to qualify for the mean score ranking.
    """
    return ProductStatistics.over(spark, data_dir).run().result()


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most rated products per one-hour window, sliding every minute.

    A ranking is final once a rating past its window end arrives, so late ratings only count in windows still open.
    """
    return TrendingProducts.over(spark, data_dir).run().result()
