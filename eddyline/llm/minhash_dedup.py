"""Near-duplicate detection: generate candidates with MinHash LSH, filter by odd sketch, verify on full shingle sets.

Documents with identical shingle sets are deduplicated first. No stage emits candidate pairs. Buckets are split into
tiles, a text is shuffled to a tile only if its sketch is similar to another in that tile, and each tile returns a
spanning forest of its verified edges.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from eddyline.llm.arrays import concat_ranges, chunk_by_budget
from eddyline.llm.batches import map_texts, to_matrix, chunk_texts
from eddyline.llm.components import connected_components, with_component
from eddyline.llm.joins import filter_by_ids, salted_join, with_group_aggregates
from eddyline.llm.odd_sketch import DESCRIPTION, SimilaritySettings, build_shingle_sets
from eddyline.llm.scratch import scratch_tables
from eddyline.llm.tiles import (
    PLACEMENT_COLUMNS,
    map_tiles,
    get_comparison_ranges,
    assign_diagonal_tiles,
    tiles,
)
from eddyline.llm.words import sanitized_text
from eddyline.session import Materialiser, materialize

# A document uses one unit of block capacity (``places``) per this many shingles, capped at an eighth of the block.
_SHINGLES_PER_PLACE = 1024
_MIN_TEXTS_PER_BLOCK = 8

# A bucket with more than this many blocks outside its largest component is reduced before the all-pairs comparison.
_HOT_BUCKET_BLOCKS = 4

_PAIRS_PER_STEP = 1 << 15


def near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_rows: int = 256,
) -> DataFrame:
    """Group ``docs`` (doc_id, text) into connected components of near-duplicates.

    For each input row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether the two ids are equal). Rows with a null id, null text or no words match nothing and are kept.
    Texts are never truncated. Rows that share an id are treated as one document, and all of them are returned. Empty
    input gives an empty result. ``block_rows`` only affects task size.
    """
    with scratch_tables(docs.sparkSession) as persist:
        input_df = docs.select(col("doc_id").cast("long"), "text")
        is_comparable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
        signatures = map_texts(input_df, similarity.describe, DESCRIPTION, ["doc_id"])
        signatures = persist(
            signatures.withColumn("digest", when(is_comparable, col("digest")))
        )
        signature_aggs = (
            first(name).alias(name) for name in ("n_shingles", "sketch", "bands")
        )
        distinct_sets = persist(
            signatures.filter(is_comparable)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("id"), *signature_aggs)
        )

        search = _CandidateSearch.among(
            distinct_sets, input_df, similarity, block_rows, persist
        )
        labels = search.link_the_rest(search.link_crowds())

        set_components = with_component(distinct_sets.select("digest", "id"), labels)
        joined = salted_join(
            signatures.select("doc_id", "n_shingles", "digest"),
            set_components,
            "digest",
            "doc_id",
        )
        component = coalesce("component", "doc_id")
        is_representative = col("doc_id").eqNullSafe(component)
        return materialize(
            joined.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_representative.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per component of near-duplicates, preserving all columns.

    Keeps the row with the smallest id. If several rows share that id, keeps one whose text sorts last.
    """
    dedup_results = near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    id_stats = dedup_results.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = materialize(id_stats.filter("NOT kept OR rows > 1"))
    unaffected_docs = filter_by_ids(docs, affected_ids.select("doc_id"), "anti")
    duplicate_ids = affected_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    duplicates = filter_by_ids(docs, duplicate_ids, "semi").select(
        "doc_id", sanitized_text(), struct("*").alias("row")
    )
    return unaffected_docs.union(
        duplicates.groupBy("doc_id")
        .agg(max_by("row", "text").alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _CandidateSearch:
    """Near-duplicate search over the distinct shingle sets that share an LSH band with another set.

    ``postings`` holds their (bucket, id, places), and ``suspects`` has one row per candidate with its sketch and text.
    Buckets are keyed by their smallest id, which merges the many band buckets that hold the same near-duplicates.
    """

    postings: DataFrame
    suspects: DataFrame
    similarity: SimilaritySettings
    block_rows: int
    keep: Materialiser

    @classmethod
    def among(
        cls,
        distinct_sets: DataFrame,
        docs: DataFrame,
        similarity: SimilaritySettings,
        block_rows: int,
        keep: Materialiser,
    ) -> _CandidateSearch:
        """Find the bands shared by multiple shingle sets, and fetch the texts of those sets."""
        max_doc_cost = math.ceil(block_rows / _MIN_TEXTS_PER_BLOCK)
        doc_cost = least(
            ceil(col("n_shingles") / _SHINGLES_PER_PLACE), lit(max_doc_cost)
        )
        bands = distinct_sets.select(
            "id", doc_cost.alias("places"), explode("bands").alias("band")
        )
        shared_bands = with_group_aggregates(
            bands,
            "band",
            "id",
            col("members") > 1,
            members=count("*"),
            bucket=F.min("id"),
        )
        postings = keep(shared_bands.select("bucket", "id", "places").distinct())
        texts = filter_by_ids(docs, postings.select("id"), "semi").select(
            col("doc_id").alias("id"), sanitized_text()
        )
        candidates = keep(
            texts.join(distinct_sets.select("id", "n_shingles", "sketch"), "id")
        )
        return cls(postings, candidates, similarity, block_rows, keep)

    def link_crowds(self) -> DataFrame:
        """Label large groups of near-duplicates in linear time, avoiding an all-pairs comparison.

        Each component in a hot bucket has one representative assigned to one block, and the bucket's smallest id is
        replicated to every block. Repeats as long as each iteration halves the number of components in hot buckets.
        """
        labels = self.postings.select("id", col("id").alias("component")).limit(0)
        is_hot = col("rest") > _HOT_BUCKET_BLOCKS * self.block_rows
        bucket_aggs = {
            "rest": F.sum("all_places") - F.max("all_places"),
            "crowd": F.sum("places"),
        }
        prev_num_components = math.inf
        for iteration in itertools.count():
            grouped = with_component(self.postings, labels).groupBy(
                "bucket", "component"
            )
            representatives = grouped.agg(
                F.min("id").alias("id"),
                min_by("places", "id").alias("places"),
                F.sum("places").alias("all_places"),
            )
            hot_buckets = self.keep(
                with_group_aggregates(
                    representatives, "bucket", "id", is_hot, **bucket_aggs
                )
            )
            num_components = hot_buckets.select("component").distinct().count()
            if not 0 < num_components <= prev_num_components / 2:
                break
            prev_num_components = num_components
            block = pmod(
                xxhash64("id", lit(iteration)), ceil(col("crowd") / self.block_rows)
            )
            assignments = hot_buckets.select(
                "bucket",
                block.alias("block"),
                explode(array("id", "bucket")).alias("member"),
            )
            labels = self._confirm(
                assign_diagonal_tiles(
                    assignments.withColumnRenamed("member", "id").distinct()
                ),
                labels,
            )
        return labels

    def link_the_rest(self, labels: DataFrame) -> DataFrame:
        """Verify all LSH candidates that are still in different components, and return the updated ``labels``."""
        placements = tiles(with_component(self.postings, labels), self.block_rows)
        with_sketches = placements.join(
            with_component(self.suspects.drop("text"), labels), "id"
        )
        schema = ", ".join(f"{name} long" for name in PLACEMENT_COLUMNS)
        return self._confirm(
            map_tiles(
                with_sketches, partial(_filter_by_sketch, self.similarity), schema
            ),
            labels,
        )

    def _confirm(self, placements: DataFrame, labels: DataFrame) -> DataFrame:
        with_texts = placements.join(with_component(self.suspects, labels), "id")
        edges = map_tiles(
            with_texts, partial(_merge, self.similarity), "id long, component long"
        )
        return connected_components(labels.union(edges), self.keep)


def _filter_by_sketch(
    similarity: SimilaritySettings, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[list]:
    """Keep the placements of documents whose odd sketch indicates a possible match in the same tile."""
    components = rows["component"].to_numpy()
    sizes = rows["n_shingles"].to_numpy()
    sketches = to_matrix(rows["sketch"])
    range_starts, counts = get_comparison_ranges(rows, bounds)
    has_candidate = np.zeros(len(rows), bool)
    for chunk in chunk_by_budget(counts, _PAIRS_PER_STEP):
        pairs = np.stack(
            [
                np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk]),
                concat_ranges(range_starts[chunk], counts[chunk]),
            ]
        )
        pairs = pairs[:, components[pairs[0]] != components[pairs[1]]]
        has_candidate[pairs[:, similarity.may_link(sketches, sizes, *pairs)]] = True
    yield [rows[name].to_numpy()[has_candidate] for name in PLACEMENT_COLUMNS]


def _merge(
    similarity: SimilaritySettings, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[list]:
    """Merge each tile's components by exact Jaccard similarity, yielding edges to the smallest merged component id."""
    texts = rows["text"]
    sketches = to_matrix(rows["sketch"])
    components = rows["component"].to_numpy()
    chunks = (
        build_shingle_sets(texts[chunk].to_pylist(), similarity.shingle_words)
        for chunk in chunk_texts(texts)
    )
    shingle_sets = list(itertools.chain.from_iterable(chunks))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    range_starts, _ = get_comparison_ranges(rows, bounds)
    merged = components.copy()
    for start, end in itertools.pairwise(bounds.tolist()):
        tile_labels = merged[start:end]
        for row in range(start, end):
            candidates = range_starts[row] + np.flatnonzero(
                merged[range_starts[row] : end] != merged[row]
            )
            if len(candidates):
                candidates = candidates[
                    similarity.may_link(sketches, sizes, row, candidates)
                ]
            if len(candidates) and sizes[row]:
                matched_labels = merged[
                    [
                        row,
                        *candidates[
                            similarity.links(
                                shingle_sets[row], [shingle_sets[i] for i in candidates]
                            )
                        ],
                    ]
                ]
                tile_labels[np.isin(tile_labels, matched_labels)] = matched_labels.min()
    yield [components[merged != components], merged[merged != components]]
