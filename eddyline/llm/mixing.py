"""Mix sources to target weights using weighted sampling without replacement.

A source whose target exceeds its size is first repeated for whole epochs. To fill the remainder, each document gets
an exponential sampling key divided by its quality weight (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006). Documents are selected in key order until their cumulative size reaches the remainder.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_replace,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from eddyline.llm.joins import lookup_join
from eddyline.llm.scratch import scratch_tables
from eddyline.llm.words import split_words, sanitized_text
from eddyline.session import Materialiser, materialize

# Each source's keys are bucketed into equal-width ranges on a log scale. For any weights, a range of width 1 / n is
# expected to hold less than 1 / n of the documents. Only the range in which the target is reached needs sorting.
_MIN_RANGES = 16
_ROWS_PER_RANGE = 1_000_000

_MIN_QUALITY = 1e-9


def prose_quality_weight() -> Column:
    """Return a simple quality weight: the squared fraction of ``text`` that is whitespace or non-uppercase letters."""
    num_other_chars = length(regexp_replace("text", r"[\p{Ll}\p{Lo}\p{M}\s]+", ""))
    return F.pow(1 - try_divide(num_other_chars, length("text")), 2)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows that repeat ``cycle`` over the sources in code point order, with null last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = get(lit([float(weight) for weight in cycle]), rank % len(cycle))
    return docs.select("source").distinct().withColumn("weight", weight)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a data mix. ``sources`` holds each source's size, target, whole epochs and cutoff key."""

    sized: DataFrame
    sources: DataFrame
    key: Column

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 2,
        quality: Column | None = None,
        seed: int = 0,
    ) -> MixPlan:
        """Allocate ``budget`` times the word count of ``docs`` (doc_id, text, source) by ``weights`` (source, weight).

        Each target is capped at ``max_epochs`` times its source's word count, and the excess is redistributed by
        weight. Documents are never split, so a source misses its target by at most half a document. ``quality`` is an
        expression over ``docs``; higher values make a document more likely to be sampled in the fractional epoch.

        Null is treated as a separate source, and sources without a positive weight are not sampled. Null text counts
        as zero words. Null or non-positive quality has the lowest priority. Key ties are broken by id, and duplicate
        rows are all counted and selected or dropped together. The plan is deterministic for a given ``seed``,
        regardless of partitioning.
        """
        uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52
        weight = (
            lit(1.0) if quality is None else nanvl(quality.cast("double"), lit(0.0))
        )
        weight = least(greatest(weight, lit(_MIN_QUALITY)), lit(1 / _MIN_QUALITY))
        key = struct((-log(uniform) / weight).alias("draw"), "doc_id")
        word_count = F.size(split_words(sanitized_text())).cast("long")
        doc_sizes = materialize(
            docs.select(
                "doc_id",
                "source",
                _origin(),
                word_count.alias("size"),
                key.alias("key"),
            )
        )
        with scratch_tables(docs.sparkSession) as persist:
            targets = _compute_targets(doc_sizes, weights, budget, max_epochs, persist)
            return cls(
                doc_sizes,
                materialize(
                    targets.join(
                        _compute_cutoff_keys(doc_sizes, targets, persist),
                        "origin",
                        "left",
                    )
                ),
                key,
            )

    def report(self) -> DataFrame:
        """Return each row's doc_id, size, source_size, target, taken (words across all copies), source and copies."""
        report_df = self._with_copies(self.sized).withColumn(
            "taken", col("size") * col("copies")
        )
        return report_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Sample the ``docs`` the plan was built from, returning one row per copy with all columns preserved."""
        with_copies = self._with_copies(
            docs.select(
                struct("*").alias("row"), "doc_id", _origin(), self.key.alias("key")
            )
        )
        return with_copies.select(
            "row", explode(array_repeat(lit(0), "copies"))
        ).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        cutoff_key = struct(
            col("last_draw").alias("draw"), col("last_id").alias("doc_id")
        )
        in_fractional_epoch = col("last_draw").isNotNull() & (col("key") <= cutoff_key)
        copies = col("epochs") + in_fractional_epoch.cast("int")
        return lookup_join(df, self.sources, "origin", "doc_id").withColumn(
            "copies", copies
        )


def _origin() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "origin"
    )


def _compute_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    persist: Materialiser,
) -> DataFrame:
    """Compute each source's size, target, whole epochs and the remainder (``rest``) after those epochs."""
    source_weights = weights.groupBy(_origin()).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = persist(
        source_sizes.join(source_weights, "origin", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    size = col("source_size")
    weight = col("weight")

    # Water-filling: raise the words per unit of weight until no additional source reaches its cap.
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= max_epochs * size
        remaining_budget = budget * F.sum(size) - F.sum(
            when(is_capped, max_epochs * size).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight

    target = least(words_per_weight * weight, (max_epochs * size).cast("double"))
    epochs = coalesce(floor(try_divide(target, size)), lit(0)).cast("int")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _compute_cutoff_keys(
    doc_sizes: DataFrame, targets: DataFrame, persist: Materialiser
) -> DataFrame:
    """Find the largest key sampled in each source's fractional epoch, using a two-level prefix sum."""
    resolution = max(_MIN_RANGES, math.ceil(doc_sizes.count() / _ROWS_PER_RANGE))
    bucketed = doc_sizes.withColumn("range", floor(log("key.draw") * resolution))
    ranges = bucketed.groupBy("origin", "range").agg(
        F.sum("size").alias("words"), F.max("key").alias("key")
    )
    running_total = F.sum("words").over(Window.partitionBy("origin").orderBy("range"))
    ranges = ranges.join(targets.filter("rest > 0").select("origin", "rest"), "origin")
    ranges = persist(
        ranges.withColumn("room", col("rest") - (running_total - col("words"))).filter(
            "room > 0"
        )
    )

    cutoff_range = persist(
        ranges.filter("words > room").select("origin", "range", "room")
    )
    key_groups = bucketed.join(cutoff_range, ["origin", "range"]).groupBy(
        "origin", "room", "key"
    )
    key_groups = key_groups.agg(F.sum("size").alias("words"))
    midpoint = (
        F.sum("words").over(Window.partitionBy("origin").orderBy("key"))
        - col("words") / 2
    )
    within_budget = key_groups.withColumn("middle", midpoint).filter("middle <= room")
    selected_keys = within_budget.select("origin", "key").union(
        ranges.filter("words <= room").select("origin", "key")
    )
    cutoffs = selected_keys.groupBy("origin").agg(F.max("key").alias("key"))
    return cutoffs.select(
        "origin", col("key.draw").alias("last_draw"), col("key.doc_id").alias("last_id")
    )
