"""Personalised recommendations, and the serving table that joins all rankings with the catalogue."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    max_by,
    sort_array,
    struct,
)

from eddyline.job import BatchJob, Output, Work
from eddyline.operators.joins import lookup_join
from eddyline.operators.ranking import top_k
from eddyline.plans.shop.rankings import (
    rank_products_all_time,
    get_current_trending,
    aggregate_monthly_ratings,
)
from eddyline.plans.shop.ratings import (
    INTERACTIONS_SCHEMA,
    USER_PRODUCT_KEY,
    RATING_KEY,
    STORED_RATINGS_SCHEMA,
    count_interactions,
    deduplicate_ratings,
)
from eddyline.plans.shop.similarity import (
    LIST_LENGTH,
    ItemSimilarity,
    descending_sort_key,
)
from eddyline.session import Materialiser
from eddyline.sources.inputs import ENVELOPE_SCHEMA, PRODUCTS, RATINGS
from eddyline.sources.tables import (
    COMPACTION_THRESHOLD,
    AppendTable,
    CounterTable,
    KeyedTable,
    SnapshotTable,
)
from eddyline.streaming.job import MicroBatch, StreamJob

HIGH_SCORE_THRESHOLD = 3

_MAX_BROADCAST_DEPTHS = 50_000


def _rating_bias_sql(weight: str) -> str:
    return f"ln(1 + sum({weight} * high)) - ln(1 + sum({weight} * (ratings - high)))"


def _prune_neighbours(
    neighbours: DataFrame, profiles: DataFrame, min_depth: int
) -> DataFrame:
    """Truncate each product's neighbour list to its maximum ``depth`` in ``profiles``, but not below ``min_depth``.

    Other ranks are filtered out on read. Only the ``_MAX_BROADCAST_DEPTHS`` largest depths are broadcast; if that
    limit is reached, the remaining products fall back to the smallest broadcast depth.
    """
    depths = (
        profiles.filter(f"depth > {min_depth}")
        .groupBy("product_id")
        .agg(F.max("depth").alias("depth"))
    )
    top_depths = depths.orderBy(desc("depth")).limit(_MAX_BROADCAST_DEPTHS).toArrow()
    default_depth = (
        min(top_depths["depth"].to_pylist())
        if len(top_depths) == _MAX_BROADCAST_DEPTHS
        else min_depth
    )
    return (
        neighbours.join(
            broadcast(profiles.sparkSession.createDataFrame(top_depths)),
            "product_id",
            "left",
        )
        .filter(f"place <= coalesce(depth, {default_depth})")
        .select("product_id", "neighbor_id", "similarity", "place")
    )


@dataclass(frozen=True)
class CandidateSearch:
    """Precomputed inputs for per-user candidate generation.

    ``rated`` aggregates ratings per user and product. ``profiles`` aggregates them per user, with the last rated
    ``product_id`` and its neighbour search ``depth``. ``nearest`` holds the neighbour lists pruned to the depth needed.
    """

    rated: DataFrame
    profiles: DataFrame
    nearest: DataFrame

    @classmethod
    def plan(
        cls,
        history: DataFrame,
        neighbours: DataFrame,
        materialiser: Materialiser,
        length: int,
    ) -> CandidateSearch:
        """Plan a search for ``length`` candidates per user. No list in ``nearest`` is pruned below that length."""
        rating_stats = materialiser(
            history.groupBy(*USER_PRODUCT_KEY).agg(
                count("*").alias("ratings"),
                count_if(col("score") > HIGH_SCORE_THRESHOLD).alias("high"),
                F.sum("score").cast("double").alias("score_sum"),
                F.max(struct("arrived_at", "msg_id")).alias("last_arrival"),
            )
        )
        profiles = materialiser(
            rating_stats.groupBy("user_id").agg(
                F.sum("ratings").alias("history_length"),
                expr(f"{_rating_bias_sql('1')} AS mood"),
                max_by("product_id", "last_arrival").alias("product_id"),
                # Each rated product excludes at most one neighbour, which bounds the search depth.
                expr(f"int(count(*)) + {length - 1} AS depth"),
            )
        )
        return cls(
            rating_stats, profiles, _prune_neighbours(neighbours, profiles, length)
        )


def recommend(
    history: DataFrame,
    neighbours: DataFrame,
    materialiser: Materialiser,
    length: int = LIST_LENGTH,
    *,
    min_similarity: float | None = None,
    few_users: bool = False,
    searches: CandidateSearch | None = None,
) -> DataFrame:
    """Return the unrated products most similar to each user's last rated product, ranked by ``priority``.

    The priority is the mean of score times similarity to the candidate over the user's ratings, plus the bias term
    ``ln(1 + high scores) - ln(1 + low scores)``. If ``min_similarity`` is set, only ratings of products above that
    threshold contribute to the sum and the two counts, but the mean's denominator still includes all ratings.

    ``neighbours`` must hold untruncated lists, with each pair in both directions, as only one direction is joined.
    Set ``few_users`` to materialise the lookup pairs first, so Spark knows their size and can broadcast them
    instead of shuffling all of ``neighbours``. Pass ``searches`` to reuse a precomputed ``CandidateSearch``.
    """
    searches = searches or CandidateSearch.plan(
        history, neighbours, materialiser, length
    )
    rated = searches.rated
    profiles = searches.profiles.select("user_id", "history_length", "mood")
    ranks = searches.profiles.selectExpr(
        "user_id", "product_id", "explode(sequence(1, depth)) AS place"
    )
    nearest = searches.nearest.join(
        ranks if few_users else ranks.hint("merge"), ["product_id", "place"]
    ).selectExpr("user_id", "neighbor_id AS product_id", "place AS nearness")
    candidates = top_k(
        nearest.join(rated, list(USER_PRODUCT_KEY), "left_anti"),
        ["user_id"],
        ["nearness"],
        length,
    )

    rating_stats = rated.selectExpr(
        "user_id", "product_id AS neighbor_id", "score_sum", "ratings", "high"
    )
    lookup_pairs = lookup_join(
        rating_stats, candidates.drop("place", "nearness"), ["user_id"]
    )
    if few_users:
        lookup_pairs = materialiser(lookup_pairs)
    weight = "1" if min_similarity is None else f"int(similarity > {min_similarity})"
    bias_col = "mood" if min_similarity is None else "similar_mood"
    similarities = neighbours.selectExpr(
        "product_id AS lesser", "neighbor_id AS greater", "similarity"
    )
    join_condition = expr(
        "lesser = least(product_id, neighbor_id) AND greater = greatest(product_id, neighbor_id)"
    )
    scored = (
        lookup_pairs.join(similarities.filter("lesser < greater"), join_condition)
        .groupBy(*USER_PRODUCT_KEY)
        .agg(
            expr(f"sum({weight} * score_sum * similarity) AS liking"),
            expr(f"{_rating_bias_sql(weight)} AS similar_mood"),
        )
        .join(profiles.hint("merge"), "user_id")
        .selectExpr(
            *USER_PRODUCT_KEY, f"liking / history_length + {bias_col} AS priority"
        )
    )
    return top_k(
        scored, ["user_id"], [descending_sort_key("priority"), "product_id"], length
    )


@dataclass(kw_only=True)
class OnlineRecommender(StreamJob):
    """Store each streamed rating and refresh its user's recommendations.

    ``similarities`` is the output location of ``ItemSimilarity``; each micro-batch reads its latest snapshot.
    """

    reads = RATINGS
    store = Output(KeyedTable, STORED_RATINGS_SCHEMA, keys=RATING_KEY)
    interactions = Output(CounterTable, INTERACTIONS_SCHEMA, keys=USER_PRODUCT_KEY)
    history = Output(
        AppendTable,
        f"{ENVELOPE_SCHEMA}, user_id bigint, product_id bigint, score decimal(5,1)",
        merge_every=COMPACTION_THRESHOLD,
    )
    recommendations = Output(
        KeyedTable,
        "user_id bigint, products array<struct<place: int, product_id: bigint, priority: double>>",
        keys=["user_id"],
    )

    similarities: str
    length: int = LIST_LENGTH
    min_similarity: float | None = None

    def stream(self) -> DataFrame:
        return self.source_stream().dropna()

    def process(self, batch: MicroBatch) -> None:
        ratings = batch.rows
        batch.write(self.store, deduplicate_ratings(ratings))
        batch.write(self.interactions, count_interactions(ratings))
        batch.write(self.history, ratings)

        batch_users = ratings.select("user_id").distinct()
        previous = lookup_join(
            batch.previous(self.history), batch_users, ["user_id"], "left_semi"
        )
        neighbours = ItemSimilarity.neighbours.open(
            self.spark, self.similarities
        ).read()
        history = ratings.drop("rated_at").unionByName(previous)
        is_incremental = bool(self.history.parts(batch.version))
        ranked = recommend(
            history,
            neighbours,
            batch.keep,
            self.length,
            min_similarity=self.min_similarity,
            few_users=is_incremental,
        )
        entries = ranked.selectExpr(
            "user_id", "struct(place, product_id, priority) AS entry"
        )
        by_user = entries.unionByName(batch_users, allowMissingColumns=True).groupBy(
            "user_id"
        )
        batch.write(
            self.recommendations,
            by_user.agg(sort_array(collect_list("entry")).alias("products")),
        )

    def result(self) -> DataFrame:
        entries = self.recommendations.read().selectExpr("user_id", "inline(products)")
        return entries.select("user_id", "product_id", "priority", "place")


@dataclass(kw_only=True)
class RecommendationFeed(BatchJob):
    """Build the serving table: the hot, good, similar, personal and trending rankings with product details.

    The table is denormalised and keyed by list, owner and rank, so serving a shop page takes one lookup and no join.
    """

    reads = RATINGS
    also_reads = {"products": PRODUCTS}
    feed = Output(
        SnapshotTable,
        "list_name string, owner_id bigint, place int, product_id bigint, metric double, "
        "product_name string, image_url string",
    )

    products: str
    similarities: str
    length: int = LIST_LENGTH
    min_similarity: float | None = None

    def process(self, ctx: Work) -> None:
        ratings = self.read_source().dropna()
        neighbours = ItemSimilarity.neighbours.open(
            self.spark, self.similarities
        ).read()
        catalogue = self.read_other("products").select(
            "product_id", "product_name", "image_url"
        )
        details = top_k(
            catalogue,
            ["product_id"],
            ["product_name NULLS LAST", "image_url NULLS LAST"],
            1,
        ).drop("place")
        searches = CandidateSearch.plan(ratings, neighbours, ctx.keep, self.length)
        # Materialise the pruned neighbours: they are small, and both the similar and personal rankings use them.
        searches = replace(searches, nearest=ctx.keep(searches.nearest))
        rankings = (
            rank_products_all_time(
                aggregate_monthly_ratings(ratings), self.length
            ).selectExpr(
                "list_name", "0L AS owner_id", "place", "product_id", "metric"
            ),
            searches.nearest.filter(col("place") <= self.length).selectExpr(
                "'similar'",
                "product_id AS owner_id",
                "place",
                "neighbor_id",
                "similarity",
            ),
            recommend(
                ratings, neighbours, ctx.keep, self.length, searches=searches
            ).selectExpr("'personal'", "user_id", "place", "product_id", "priority"),
            get_current_trending(ratings, ctx, self.length).selectExpr(
                "'trending'", "0L", "place + 1", "product_id", "double(rating_count)"
            ),
        )
        ctx.write(
            self.feed,
            lookup_join(
                reduce(DataFrame.union, rankings), details, ["product_id"], "left"
            ),
        )

    def result(self) -> DataFrame:
        return self.feed.read()


def online_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recommendations as of their latest rating.

    The candidates are the ten unrated products most similar to the last rated one. Candidates that are more
    similar to the user's highly rated products rank higher.
    """
    similarities_path = ItemSimilarity.over(spark, data_dir).run().output
    return (
        OnlineRecommender.over(spark, data_dir, similarities=similarities_path)
        .run()
        .result()
    )


def recommendation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten entries for all five ranking types, enriched with product names and images.

    ``owner_id`` is the product id for ``similar``, the user id for ``personal``, and 0 otherwise. Products missing
    from the catalogue are kept with null details.
    """
    similarities_path = ItemSimilarity.over(spark, data_dir).run().output
    return (
        RecommendationFeed.over(spark, data_dir, similarities=similarities_path)
        .run()
        .result()
    )
