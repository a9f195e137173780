"""Item-to-item similarity based on rating co-occurrence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyline.job import BatchJob, Output, Work
from eddyline.operators.cooccurrence import cooccurrence
from eddyline.operators.lists import collect_sorted
from eddyline.operators.ranking import top_k
from eddyline.operators.scan import row_count, scan
from eddyline.operators.slicing import over
from eddyline.plans.shop.ratings import USER_PRODUCT_KEY
from eddyline.session import Materialiser, materialize
from eddyline.sources.inputs import RATINGS
from eddyline.sources.tables import SnapshotTable

LIST_LENGTH = 10


def descending_sort_key(expr: str) -> str:
    """Return SQL for an integer key that sorts ``expr`` descending, rounded to 9 decimals to ignore float error."""
    return f"-floor({expr} * 1e9 + 0.5d)"


def rank_neighbours(
    ratings: DataFrame, materialiser: Materialiser, k: int | None = None
) -> DataFrame:
    """Rank each product's neighbours by the cosine similarity of their rater sets, starting at rank 1.

    If ``k`` is set, only the top ``k`` are returned, and other pairs are pruned in the tasks that count them.
    Lists are ranked in the partition that counted them. Only those too large for one task are reshuffled, in slices.
    """
    interactions = materialiser(ratings.dropna().select(*USER_PRODUCT_KEY).distinct())
    pairs = cooccurrence(
        interactions,
        basket="user_id",
        item="product_id",
        both_ways=True,
        keep=materialiser,
    ).selectExpr(
        "low.item AS product_id",
        "high.item AS neighbor_id",
        "shared AS common_users",
        "shared / sqrt(double(low.baskets) * high.baskets) AS similarity",
        "spread",
    )
    directed_pairs = pairs.selectExpr(
        "*", f"{descending_sort_key('similarity')} AS remoteness"
    )
    colocated = directed_pairs.filter("NOT spread")
    skewed = directed_pairs.filter("spread")
    partition_by = ["product_id"]
    order_by = ["remoteness", "neighbor_id"]
    if k:
        ranked = top_k(colocated, partition_by, order_by, k).union(
            top_k(skewed, partition_by, order_by, k)
        )
    else:
        locally_ranked = colocated.selectExpr(
            "*", f"row_number() {over(partition_by, order_by)} AS place"
        )
        ranked = locally_ranked.union(
            scan(materialiser(skewed), partition_by, order_by, place=row_count())
        )
    return ranked.drop("remoteness", "spread")


@dataclass(kw_only=True)
class ItemSimilarity(BatchJob):
    """Write each product's ranked neighbours for the downstream recommendation jobs."""

    reads = RATINGS
    neighbours = Output(
        SnapshotTable,
        "product_id bigint, neighbor_id bigint, common_users bigint, similarity double, place int",
    )

    def process(self, ctx: Work) -> None:
        ctx.write(self.neighbours, rank_neighbours(self.read_source(), ctx.keep))

    def result(self) -> DataFrame:
        return self.neighbours.read()


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pair of co-rated products, in both directions, with its similarity and rank.

    Similarity is the number of common raters divided by the geometric mean of the two products' rater counts.
    Scores are ignored, and no users or neighbours are pruned.
    """
    return ItemSimilarity.over(spark, data_dir).run().result()


def similar_item_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product with its ten nearest neighbours, most similar first, for the product page.

    Products with no co-rated product are omitted.
    """
    top_neighbours = rank_neighbours(
        RATINGS.load(spark, data_dir), materialize, LIST_LENGTH
    )
    return top_neighbours.groupBy("product_id").agg(
        collect_sorted("neighbor_id", "place").alias("neighbor_ids"),
        F.max("similarity").alias("best_similarity"),
    )
