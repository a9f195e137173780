"""Rating storage: the ratings table, interaction counters and per-user rating histories."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from eddyline.functions.fields import any_text, integer, number
from eddyline.job import FileJob, Output, Work
from eddyline.operators.lists import collect_paged_lists, collect_full_lists
from eddyline.operators.ranking import get_last_arrivals
from eddyline.sources.feeds import DelimitedFormat, accepted, select_feed
from eddyline.sources.inputs import ENVELOPE_SCHEMA, RATINGS, RAW_LINES
from eddyline.sources.tables import AppendTable, CounterTable, KeyedTable
from eddyline.streaming.job import MicroBatch, StreamJob

USER_PRODUCT_KEY = ("user_id", "product_id")
RATING_KEY = (*USER_PRODUCT_KEY, "rated_at")
RATING_LINES = DelimitedFormat(
    {"user_id": integer, "product_id": integer, "score": number, "rated_at": integer}
)
CELL_LINES = DelimitedFormat(
    dict.fromkeys(("row_key", "qualifier", "value"), any_text), separator="\t"
)

STORED_RATINGS_SCHEMA = "user_id bigint, product_id bigint, rated_at int, score decimal(5,1), last_msg_id bigint"
INTERACTIONS_SCHEMA = "user_id bigint, product_id bigint, interactions bigint"

_STREAM_CUTOVER_TIME = datetime(2023, 12, 12, tzinfo=UTC)


def deduplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Drop rows with nulls and keep the last arrival for each user, product and rating time."""
    return get_last_arrivals(ratings.dropna(), RATING_KEY).withColumnRenamed(
        "msg_id", "last_msg_id"
    )


def count_interactions(ratings: DataFrame) -> DataFrame:
    """Count the rows per user and product."""
    return ratings.groupBy(*USER_PRODUCT_KEY).agg(count("*").alias("interactions"))


def ratings_from_cells(cells: DataFrame) -> DataFrame:
    """Pivot a wide-column store's cell writes into rows, dropping incomplete ones. Non-numeric scores default to 0."""
    column_mapping = {
        "userId": "user_text",
        "productId": "product_text",
        "score": "score",
        "timestamp": "time_text",
    }
    latest_value_exprs = (
        expr(
            f"max_by(value, struct(arrived_at, msg_id)) FILTER (WHERE qualifier = '{qualifier}') AS {name}"
        )
        for qualifier, name in column_mapping.items()
    )
    complete_rows = cells.groupBy("row_key").agg(*latest_value_exprs).dropna()
    return complete_rows.withColumn("score", coalesce(number(col("score")), lit(0.0)))


@dataclass(kw_only=True)
class RatingFileLoad(FileJob):
    """Upsert a CSV export of ratings into the ratings table and both interaction count tables.

    Counts are overwritten rather than incremented, so reloading the same export is idempotent.
    """

    store = Output(
        KeyedTable,
        "user_id bigint, product_id bigint, rated_at bigint, score double",
        keys=RATING_KEY,
    )
    user_products = Output(KeyedTable, INTERACTIONS_SCHEMA, keys=USER_PRODUCT_KEY)
    product_users = Output(
        KeyedTable,
        "product_id bigint, user_id bigint, interactions bigint",
        keys=USER_PRODUCT_KEY[::-1],
    )

    feed: str = "rating_csv"

    def process(self, ctx: Work) -> None:
        ratings = self.well_formed(ctx, RATING_LINES.decode)
        ctx.write(self.store, deduplicate_ratings(ratings))
        counts = ctx.keep(count_interactions(ratings))
        for table in (self.user_products, self.product_users):
            ctx.write(table, counts.sortWithinPartitions(*table.keys))

    def result(self) -> DataFrame:
        return self.store.read().join(self.user_products.read(), list(USER_PRODUCT_KEY))


@dataclass(kw_only=True)
class RatingStore(StreamJob):
    """Upsert the rating stream into the ratings table with last-write-wins semantics.

    If ``since`` is set, only ratings arriving from that time on are streamed; ``load_backlog`` backfills the rest.
    """

    reads = RATINGS
    store = Output(KeyedTable, STORED_RATINGS_SCHEMA, keys=RATING_KEY)

    since: datetime | None = None

    def load_backlog(self) -> Self:
        """Backfill the table with the ratings that arrived before ``since``. Call this before the first run."""
        self.store.overwrite(
            deduplicate_ratings(
                self.read_source().filter(col("arrived_at") < self.since)
            )
        )
        return self

    def stream(self) -> DataFrame:
        ratings = self.source_stream()
        return (
            ratings
            if self.since is None
            else ratings.filter(col("arrived_at") >= self.since)
        )

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.store, deduplicate_ratings(batch.rows))

    def result(self) -> DataFrame:
        return self.store.read()


@dataclass(kw_only=True)
class InteractionCounters(StreamJob):
    """Increment the user-product counter exactly once for each rating message."""

    reads = RATINGS
    counters = Output(CounterTable, INTERACTIONS_SCHEMA, keys=USER_PRODUCT_KEY)

    def stream(self) -> DataFrame:
        return self.source_stream().select(*USER_PRODUCT_KEY).dropna()

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.counters, count_interactions(batch.rows))

    def result(self) -> DataFrame:
        return self.counters.read()


@dataclass(kw_only=True)
class RatingHistories(StreamJob):
    """Append each rating to its user's history. Entries are stored one per row and collected into arrays on read."""

    reads = RATINGS
    entries = Output(AppendTable, f"{ENVELOPE_SCHEMA}, user_id bigint, entry string")

    def stream(self) -> DataFrame:
        ratings = self.source_stream().dropna(subset=[*USER_PRODUCT_KEY, "score"])
        return ratings.selectExpr(
            "msg_id", "arrived_at", "user_id", "concat(product_id, ':', score) AS entry"
        )

    def process(self, batch: MicroBatch) -> None:
        batch.write(self.entries, batch.rows)

    def result(self) -> DataFrame:
        return collect_full_lists(self.entries.read(), ["user_id"], "entry").selectExpr(
            "user_id",
            "bigint(size(items)) AS entries",
            "items AS oldest_first",
            "reverse(items) AS newest_first",
        )

    def pages(self, page_size: int = 20) -> DataFrame:
        """Return paginated histories, oldest first. Unlike ``result``, this scales to histories of any length."""
        return collect_paged_lists(
            self.entries.read(), ["user_id"], "entry", page_size
        ).withColumnRenamed("items", "entries")


def ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings loaded from the CSV feed, joined with their user-product interaction counts.

    Only the last line per user, product and rating time is stored, but duplicates still count as interactions.
    """
    return RatingFileLoad.over(spark, data_dir).run().result()


def rating_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings table after a backfill followed by streaming upserts.

    The last write per user, product and rating time wins, regardless of the cutover time.
    """
    return (
        RatingStore.over(spark, data_dir, since=_STREAM_CUTOVER_TIME)
        .load_backlog()
        .run()
        .result()
    )


def interaction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored count of rating messages per user and product.

    Messages with a null score or rating time are included. Replaying a batch does not double-count them.
    """
    return InteractionCounters.over(spark, data_dir).run().result()


def rating_history_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating history, both oldest first and newest first.

    Entries are ``product_id:score`` strings such as ``731:4.0``, in arrival order. Resent ratings are not deduplicated.
    """
    return RatingHistories.over(spark, data_dir).run().result()


def rating_history_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating history in pages of twenty entries to keep the row size bounded.

    Page 0 holds the oldest entries.
    """
    return RatingHistories.over(spark, data_dir).run().pages()


def rating_cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild rating rows from the cell write feed, keeping only rows that have all four cells.

    The latest write to each cell wins. Ids and timestamps are left as raw strings.
    """
    lines = select_feed(RAW_LINES.load(spark, data_dir), "rating_cells")
    return ratings_from_cells(accepted(CELL_LINES.decode(lines)))
