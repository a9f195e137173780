"""Near-duplicate vector detection using a pivot-permutation index.

Similar vectors rank a fixed set of reference points (pivots) in nearly the same order of distance (Amato and Savino,
"Approximate Similarity Search in Metric Spaces using Inverted Files", 2008). A vector's signature is its nearest
pivots, and it is indexed in the posting lists of the first few. Two vectors in a list form a candidate pair if their
signatures share enough pivots, and are linked if their exact cosine similarity meets the threshold. Candidates always
share two indexed pivots, so long lists can be partitioned by a second pivot without changing the result.

Large duplicate clusters take linear time. Identical vectors are deduplicated first. Vectors within half the threshold
angle of a pivot form its *core*. The triangle inequality guarantees they are all linked, so they are only counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    struct,
    when,
    xxhash64,
)

from eddyline.llm.batches import to_list_array, to_matrix
from eddyline.llm.components import connected_components, with_component
from eddyline.llm.joins import salted_join, with_group_aggregates
from eddyline.llm.scratch import scratch_tables
from eddyline.llm.tiles import map_tiles, get_comparison_ranges, tiles
from eddyline.session import materialize

_PIVOTS_PER_SQRT_ROWS = 4
_SAMPLES_PER_PIVOT = 2
_COSINES_PER_STEP = 1 << 21

# A pivot id packs the vector dimension into the high bits and the pivot index into the low bits.
_PIVOT_BITS = 20

# Prevents rounding error from including a vector on the boundary of a core.
_CORE_MARGIN = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Similarity threshold and search parameters for the pivot index.

    A vector's signature is its ``described`` nearest pivots, and it is indexed under the first ``posted``. Candidates
    share two indexed pivots and ``min_shared`` signature pivots. For n vectors, 4 * sqrt(n) pivots, capped at
    ``max_pivots``, are selected from a sample twice that size. ``block_rows`` only affects task size.
    """

    min_cosine: float = 0.95
    described: int = 24
    posted: int = 9
    min_shared: int = 5
    max_pivots: int = 16_384
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine <= 1 or not 1 < self.posted <= self.described < 256:
            raise ValueError(
                "need 0 < min_cosine <= 1 and 1 < posted <= described < 256"
            )


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding) with a double-precision cosine of at least ``settings.min_cosine``.

    Each input row yields ``vec_id``, ``n_links`` (the number of other rows directly linked), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that id is its own). There are no false positives;
    about one in a thousand pairs right at the threshold is missed. Vectors that are null, empty or zero, contain a
    null or non-finite element, or have a null id are kept and never linked. Vectors of different dimensions are never
    linked. Duplicate rows are linked to each other and all returned. Empty input produces an empty result.
    """
    with scratch_tables(vectors.sparkSession) as checkpoint:
        hashed = vectors.select(
            col("vec_id").cast("long"), "embedding", _fingerprint().alias("fingerprint")
        )
        dedup_aggs = (
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        deduped = checkpoint(
            hashed.filter("fingerprint IS NOT NULL")
            .groupBy("fingerprint")
            .agg(*dedup_aggs)
        )

        index = PivotIndex.fit(deduped, settings)
        signatures = checkpoint(
            deduped.select("id", "copies", "embedding").mapInArrow(
                index.describe, index.DESCRIPTION
            )
        )
        core_aggs = {"component": F.min("id"), "in_core": F.sum("copies")}
        cores = signatures.filter("core IS NOT NULL").select("id", "copies", "core")
        cores = with_group_aggregates(
            cores, "core", "id", col("in_core") > 1, **core_aggs
        )
        cores = checkpoint(
            cores.select(
                "id", "component", (col("in_core") - col("copies")).alias("links")
            )
        )

        indexed = with_component(signatures, cores.drop("links"))
        postings = indexed.select(
            "id", "component", lit(1).alias("places"), explode("lists").alias("bucket")
        )
        members = indexed.drop("core", "lists").join(
            deduped.select("id", "embedding"), "id"
        )
        tiled = tiles(postings, settings.block_rows).join(members, "id")
        edges = cores.union(
            checkpoint(
                map_tiles(tiled, index.link, "id long, component long, links long")
            )
        )

        degrees = edges.groupBy("id").agg(F.sum("links").alias("links"))
        labels = connected_components(edges.drop("links"), checkpoint)
        assignments = with_component(deduped.drop("embedding"), labels).join(
            degrees, "id", "left"
        )
        component = coalesce("component", "vec_id")
        result = salted_join(
            hashed.drop("embedding"), assignments, "fingerprint", "vec_id"
        ).select(
            "vec_id",
            expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
            component.alias("component_id"),
            col("vec_id").eqNullSafe(component).alias("kept"),
        )
        return materialize(result)


def _fingerprint() -> Column:
    """Return a 128-bit hash of the embedding, or null if the row is not eligible for linking."""
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return when(
        is_valid,
        struct(
            xxhash64("embedding").alias("a"), xxhash64(lit(1), "embedding").alias("b")
        ),
    )


@dataclass(frozen=True)
class PivotIndex:
    """Index of unit-norm pivots by vector dimension, with each posting list split into ``parts`` partitions.

    Dimensions missing from the sample use the coordinate axes as pivots.
    """

    pivots: dict[int, np.ndarray]
    parts: int
    settings: IndexSettings

    DESCRIPTION = (
        "id long, copies long, core long, pivots array<long>, lists array<long>"
    )

    @classmethod
    def fit(cls, vectors: DataFrame, settings: IndexSettings) -> PivotIndex:
        """Select pivots from a deterministic sample of deduplicated ``vectors`` (id, embedding)."""
        count = vectors.count()
        num_pivots = min(
            settings.max_pivots, _PIVOTS_PER_SQRT_ROWS * math.isqrt(count + 1)
        )
        sample_df = (
            vectors.orderBy(xxhash64("id"))
            .limit(_SAMPLES_PER_PIVOT * num_pivots)
            .select("embedding")
        )
        sample = sample_df.toArrow()["embedding"].combine_chunks()
        pivots = {
            dim: _select_pivots(
                _l2_normalize(sample.take(row_indices)), num_pivots, settings.min_cosine
            )
            for dim, row_indices in _group_by_dimension(sample)
        }
        # Partitioning indexes a vector once per pivot pair, which pays off when posting lists span several blocks.
        blocks = count * settings.posted / num_pivots / settings.block_rows
        return cls(
            pivots,
            (
                math.ceil(blocks * settings.posted / 2)
                if blocks > settings.posted / 2
                else 1
            ),
            settings,
        )

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each vector's ranked nearest pivots, its posting lists, and its core, if any."""
        core_cosine = math.cos(math.acos(self.settings.min_cosine) / 2) + _CORE_MARGIN
        for batch in batches:
            for dim, row_indices in _group_by_dimension(batch["embedding"]):
                pivots = self.pivots.get(dim)
                chunk_size = max(
                    1, _COSINES_PER_STEP // (dim if pivots is None else len(pivots))
                )
                for start in range(0, len(row_indices), chunk_size):
                    chunk = batch.take(row_indices[start : start + chunk_size])
                    unit_vectors = _l2_normalize(chunk["embedding"])
                    cosines = (
                        unit_vectors if pivots is None else unit_vectors @ pivots.T
                    )
                    nearest = dim << _PIVOT_BITS | _top_k_indices(
                        cosines, self.settings.described
                    )
                    core = pa.array(
                        nearest[:, 0], mask=cosines.max(axis=1) < core_cosine
                    )
                    signatures = to_list_array(
                        nearest.ravel(), [nearest.shape[1]] * len(chunk)
                    )
                    columns = [
                        chunk["id"],
                        chunk["copies"],
                        core,
                        signatures,
                        self._lists(nearest),
                    ]
                    yield pa.record_batch(
                        columns, ["id", "copies", "core", "pivots", "lists"]
                    )

    def link(self, batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[list]:
        """Yield each linked vector's id, smallest reachable id, and link count within each tile."""
        range_starts, counts = get_comparison_ranges(batch, offsets)
        for start, end in pairwise(offsets.tolist()):
            if not counts[start]:
                continue
            tile = batch[start:end]
            left = np.flatnonzero(counts[start:end])
            right = np.arange(range_starts[start], end) - start
            src, dst = self._owned(
                tile,
                *self._verify(tile, left, right, self._candidates(tile, left, right)),
            )
            if len(src):
                ids, copies = tile["id"].to_numpy(), tile["copies"].to_numpy()
                degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
                    dst, copies[src], len(tile)
                )
                yield [
                    column[degrees > 0]
                    for column in (
                        ids,
                        _min_reachable_ids(ids, src, dst),
                        degrees.astype(np.int64),
                    )
                ]

    def _list_of(self, pivot: np.ndarray, next_pivot: np.ndarray) -> np.ndarray:
        return pivot * self.parts + next_pivot % self.parts

    def _lists(self, nearest: np.ndarray) -> pa.Array:
        """Return each vector's distinct posting list ids, derived from all pairs of its indexed pivots."""
        pivots = np.sort(nearest[:, : self.settings.posted])
        list_ids = np.sort(
            self._list_of(
                *(pivots[:, indices] for indices in np.triu_indices(pivots.shape[1], 1))
            )
        )
        is_first = np.diff(list_ids, prepend=-1) > 0
        return to_list_array(list_ids[is_first], is_first.sum(axis=1))

    def _candidates(
        self, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs that share enough pivots but not a core, using a tile-local inverted index."""
        pivots = to_matrix(tile["pivots"])
        cores = tile["component"].to_numpy()
        pivot_ids, local_ids = np.unique(pivots, return_inverse=True)
        postings = np.zeros((len(pivot_ids), len(right)), np.uint8)
        postings[local_ids[right], np.arange(len(right))[:, None]] = 1
        overlap_mask = sum(postings[p] for p in local_ids[left].T) >= min(
            self.settings.min_shared, pivots.shape[1]
        )
        return (
            overlap_mask & (left[:, None] < right) & (cores[left, None] != cores[right])
        )

    def _owned(
        self, tile: pa.RecordBatch, src: np.ndarray, dst: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep pairs whose two smallest shared indexed pivots map to this tile's list, to avoid double counting."""
        pivots = np.sort(to_matrix(tile["pivots"])[:, : self.settings.posted])
        src_pivots = pivots[src]
        shared_cumsum = sum(
            src_pivots == dst_pivot[:, None] for dst_pivot in pivots[dst].T
        ).cumsum(axis=1)
        smallest_shared = (
            src_pivots[np.arange(len(src_pivots)), (shared_cumsum >= n).argmax(axis=1)]
            for n in (1, 2)
        )
        in_bucket = (shared_cumsum[:, -1] >= 2) & (
            self._list_of(*smallest_shared) == tile["bucket"][0].as_py()
        )
        return src[in_bucket], dst[in_bucket]

    def _verify(
        self,
        tile: pa.RecordBatch,
        left: np.ndarray,
        right: np.ndarray,
        candidates: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of candidate pairs whose exact cosine similarity meets the threshold."""
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        unit_vectors = _l2_normalize(tile["embedding"])
        is_similar = (
            unit_vectors[left] @ unit_vectors[right].T >= self.settings.min_cosine
        )
        left_matches, right_matches = np.nonzero(
            is_similar & candidates[left_mask][:, right_mask]
        )
        return left[left_matches], right[right_matches]


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    dims = vectors.value_lengths().to_numpy()
    return ((dim, np.flatnonzero(dims == dim)) for dim in np.unique(dims).tolist())


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    values = to_matrix(vectors).astype(np.float64)
    # Scale first so that squaring very large or very small elements does not overflow or underflow.
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _top_k_indices(cosines: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's top values. A single pivot is padded with a dummy to form a pair."""
    cosines = (
        np.pad(cosines, [(0, 0), (0, 1)], constant_values=-2)
        if cosines.shape[1] == 1
        else cosines
    )
    count = min(count, cosines.shape[1])
    top_k = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
    return np.take_along_axis(
        top_k, np.argsort(-np.take_along_axis(cosines, top_k, 1), axis=1), 1
    )


def _select_pivots(sample: np.ndarray, count: int, min_cosine: float) -> np.ndarray:
    """Select up to ``count`` pivots, each the centroid of a seed vector and its near duplicates in the sample.

    Seeds are at least twice the threshold angle apart. If a near-duplicate cluster contained several pivots, each
    member would rank them differently.
    """
    separation_cosine = math.cos(2 * math.acos(min_cosine))
    is_eligible = np.ones(len(sample), bool)
    pivots = []
    for i, vector in enumerate(sample):
        if is_eligible[i] and len(pivots) < count:
            cosines = sample @ vector
            centroid = vector + sample[cosines >= min_cosine].sum(axis=0)
            pivots.append(centroid / np.linalg.norm(centroid))
            is_eligible &= cosines < separation_cosine
    return np.array(pivots)


def _min_reachable_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    labels = ids.copy()
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
    return labels
