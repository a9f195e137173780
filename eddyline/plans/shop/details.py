"""The product catalogue partitioned for point lookups by id, and page views enriched from it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from eddyline.job import BatchJob, Output, Work
from eddyline.operators.joins import lookup_join
from eddyline.operators.ranking import top_k
from eddyline.sources.inputs import PRODUCTS, USER_BEHAVIOR
from eddyline.sources.tables import SnapshotTable

DETAIL_COLUMNS = ("product_name", "image_url", "categories", "tags")
NUM_BUCKETS = 32

_DETAIL_SCHEMA = ", ".join(f"{name} string" for name in DETAIL_COLUMNS)


def _bucket(product_id: Column) -> Column:
    return pmod(xxhash64(product_id.cast("bigint")), lit(NUM_BUCKETS))


@dataclass(kw_only=True)
class ProductDetailLookup(BatchJob):
    """Write a lookup table with one row per product, and use it to enrich the page views at ``requests``.

    The table is hash-partitioned and sorted by product id, so a lookup reads one partition and skips all but one
    data page in its files. Deduplication keeps the first row per id, ordered by the detail columns with nulls last.
    """

    reads = PRODUCTS
    also_reads = {"requests": USER_BEHAVIOR}
    entries = Output(
        SnapshotTable,
        f"product_id bigint, {_DETAIL_SCHEMA}, bucket bigint",
        partition_by=["bucket"],
        sort_by=["product_id"],
    )
    answers = Output(
        SnapshotTable,
        f"msg_id bigint, product_id bigint, found boolean, {_DETAIL_SCHEMA}",
    )

    requests: str

    def process(self, ctx: Work) -> None:
        deduped = top_k(
            self.read_source(),
            ["product_id"],
            [f"{name} NULLS LAST" for name in DETAIL_COLUMNS],
            1,
        )
        self.entries.write(
            deduped.withColumn("bucket", _bucket(col("product_id"))).hint(
                "rebalance", "bucket"
            )
        )

        page_views = (
            self.read_other("requests")
            .filter("behavior = 'pv'")
            .selectExpr("msg_id", "item_id AS product_id")
        )
        enriched = lookup_join(page_views, self.entries.read(), ["product_id"], "left")
        ctx.write(self.answers, enriched.withColumn("found", col("bucket").isNotNull()))

    def result(self) -> DataFrame:
        return self.answers.read()


def find_product(spark: SparkSession, output_path: str, product_id: int) -> DataFrame:
    """Return a product's row, if any, from the ``ProductDetailLookup`` output, scanning only its partition."""
    lookup_key = lit(product_id)
    entries = ProductDetailLookup.entries.open(spark, output_path).read()
    return entries.filter(
        (col("bucket") == _bucket(lookup_key)) & (col("product_id") == lookup_key)
    ).drop("bucket")


def product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product page view enriched with details from the stored catalogue.

    Views with an unknown or null item id are kept and marked as not found. Resent views are not deduplicated.
    """
    return ProductDetailLookup.over(spark, data_dir).run().result()
