"""Matrix factorisation by alternating least squares (ALS) that shuffles factors rather than ratings between iterations.

Ratings are partitioned into blocks once by user and once by product. To solve one side, the other side's factors are
sent once to each block that needs them. A hot id, one with too many ratings for a block, is not limited to one task:
Spark sums its normal equations with partial aggregation, so it reaches the solver as a single row. Each id's
regularisation penalty scales with its number of ratings (Zhou et al., "Large-Scale Parallel Collaborative Filtering
for the Netflix Prize", 2008).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    zip_with,
)

from eddyline.kernels.least_squares import solve_block, solve_normal_equations
from eddyline.operators.joins import lookup_join
from eddyline.session import Materialiser

FACTORS_SCHEMA = "id bigint, factors array<double>"

_ROUTED_FACTORS_SCHEMA = "id bigint, readers array<int>, factors array<double>"
_RATINGS_PER_BLOCK = 3_000_000
_MAX_BLOCK_FRACTION = 0.25
_ITERATIONS_PER_CHECKPOINT = 4


class _RatingBlocks(NamedTuple):
    """Ratings partitioned by user or by product, as given by ``column``.

    ``placed`` is partitioned by ``block`` and has one row per id: its ``scores``, the matching ids on the other side
    (``others``) and their blocks (``readers``). Ratings of hot ids, if any, are held ungrouped in ``crowded`` instead.
    """

    column: str
    other: str
    blocks: int
    placed: DataFrame
    crowded: DataFrame | None

    @property
    def all_readers(self) -> str:
        return f"sequence(0, {self.blocks - 1}) AS readers"

    def readers(self) -> DataFrame:
        """Return each ``id`` with the blocks on the other side that need its factors."""
        regular_df = self.placed.select("id", "readers")
        if self.crowded is None:
            return regular_df
        return regular_df.union(
            self.crowded.select(self.column)
            .distinct()
            .selectExpr("*", self.all_readers)
        )


@contextmanager
def _cache_rating_blocks(
    samples: DataFrame, column: str, other: str, blocks: int, keep: Materialiser
) -> Iterator[_RatingBlocks]:
    """Cache one side's blocks within the context. Spark recomputes lost blocks from the materialised ``samples``."""
    counts_df = samples.groupBy(column).count()
    hot_ids_df = keep(
        counts_df.filter(f"count > {_RATINGS_PER_BLOCK * _MAX_BLOCK_FRACTION}").select(
            column
        )
    )
    hot_ratings_df = (
        None
        if hot_ids_df.isEmpty()
        else keep(samples.join(hot_ids_df, column, "left_semi"))
    )
    partitioned_df = (
        samples.join(hot_ids_df, column, "left_anti")
        .selectExpr(
            f"int(pmod(xxhash64({column}), {blocks})) AS block",
            f"{column} AS id",
            other,
            "score",
        )
        .repartitionById(blocks, "block")
        .groupBy("block", "id")
        .agg(sort_array(collect_list(struct(other, "score"))).alias("rated"))
        .selectExpr(
            "block",
            "id",
            f"rated.{other} AS others",
            "rated.score AS scores",
            f"sort_array(array_distinct(transform(rated.{other}, o -> int(pmod(xxhash64(o), {blocks}))))) AS readers",
        )
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        partitioned_df.count()
        yield _RatingBlocks(column, other, blocks, partitioned_df, hot_ratings_df)
    finally:
        partitioned_df.unpersist()


@dataclass(frozen=True)
class Factorisation:
    """An ALS estimator configured by its number of latent factors, iteration count and regularisation strength."""

    rank: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularisation) <= 0:
            raise ValueError("rank, iterations and regularisation must be positive")

    def start(self, ratings: DataFrame) -> DataFrame:
        """Return the initial product factors, which depend only on the product ids and the seed."""
        factors_sql = ", ".join(
            f"pmod(xxhash64(id, {self.seed}, {n}), 1000) / {500 * self.rank}"
            for n in range(self.rank)
        )
        return (
            ratings.selectExpr("product_id AS id")
            .distinct()
            .selectExpr("id", f"array({factors_sql}) AS factors")
        )

    def fit(
        self, ratings: DataFrame, keep: Materialiser
    ) -> tuple[DataFrame, DataFrame]:
        """Fit user and product factors (``FACTORS_SCHEMA``) to non-null ``ratings`` (user_id, product_id, score)."""
        samples = keep(
            ratings.selectExpr("bigint(user_id)", "bigint(product_id)", "double(score)")
        )
        # Each extra block adds copies of the factors, so use only as many as parallelism and memory require.
        num_cores = ratings.sparkSession.sparkContext.defaultParallelism
        num_blocks = max(num_cores, math.ceil(samples.count() / _RATINGS_PER_BLOCK))
        with (
            _cache_rating_blocks(
                samples, "user_id", "product_id", num_blocks, keep
            ) as by_user,
            _cache_rating_blocks(
                samples, "product_id", "user_id", num_blocks, keep
            ) as by_product,
        ):
            product_factors = keep(
                by_product.readers().join(self.start(ratings).hint("merge"), "id")
            )
            # Factors are shuffled directly to the blocks that need them. Materialise them only when they are read
            # twice, as with hot ids, and periodically to bound the plan size and the recomputation after executor loss.
            for remaining in reversed(range(self.iterations)):
                user_factors = self._solve(by_user, product_factors)
                if by_product.crowded is not None or remaining == 0:
                    user_factors = keep(user_factors)
                product_factors = self._solve(by_product, user_factors)
                if (
                    by_user.crowded is not None
                    or remaining % _ITERATIONS_PER_CHECKPOINT == 0
                ):
                    product_factors = keep(product_factors)
        return user_factors.drop("readers"), product_factors.drop("readers")

    def _solve(self, side: _RatingBlocks, fixed_factors: DataFrame) -> DataFrame:
        routed_df = fixed_factors.selectExpr(
            "explode(readers) AS block", "id", "factors"
        ).repartitionById(side.blocks, "block")
        kernel = partial(
            solve_block, rank=self.rank, regularisation=self.regularisation
        )
        regular_factors = (
            side.placed.groupBy("block")
            .cogroup(routed_df.groupBy("block"))
            .applyInArrow(kernel, _ROUTED_FACTORS_SCHEMA)
        )
        if side.crowded is None:
            return regular_factors
        hot_factors = self._solve_by_sums(
            side.crowded,
            side.column,
            fixed_factors.selectExpr(f"id AS {side.other}", "factors AS x"),
        )
        return regular_factors.unionByName(
            hot_factors.selectExpr("*", side.all_readers)
        )

    def _solve_by_sums(
        self, samples: DataFrame, id_col: str, fixed_factors: DataFrame
    ) -> DataFrame:
        index_pairs = combinations_with_replacement(range(self.rank), 2)
        terms_df = samples.join(fixed_factors, fixed_factors.columns[0])
        terms_df = terms_df.selectExpr(
            f"{id_col} AS id", "score", *(f"x[{n}] AS x{n}" for n in range(self.rank))
        )
        equations_df = terms_df.groupBy("id").agg(
            expr(
                f"array({', '.join(f'sum(x{i} * x{j})' for i, j in index_pairs)}) AS gram"
            ),
            expr(
                f"array({', '.join(f'sum(x{n} * score)' for n in range(self.rank))}) AS moments"
            ),
            (count("*") * float(self.regularisation)).alias("ridge"),
        )
        return equations_df.mapInArrow(
            partial(solve_normal_equations, rank=self.rank), FACTORS_SCHEMA
        )


def predict(
    pairs_df: DataFrame, user_factors: DataFrame, product_factors: DataFrame
) -> DataFrame:
    """Add ``user_factors``, ``product_factors`` and their dot product ``prediction``, which is null for unknown ids."""
    with_users_df = lookup_join(
        pairs_df, user_factors.toDF("user_id", "user_factors"), ["user_id"], "left"
    )
    joined_df = lookup_join(
        with_users_df,
        product_factors.toDF("product_id", "product_factors"),
        ["product_id"],
        "left",
    )
    terms = zip_with("user_factors", "product_factors", lambda x, y: x * y)
    return joined_df.withColumn(
        "prediction", aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    )
