"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math

import numpy as np

from eddyline.llm import embedding_dedup
from eddyline.llm.embedding_dedup import (
    IndexSettings,
    PivotIndex,
    find_near_duplicate_vectors,
)
from eddyline.llm.tiles import tiles
from tests.llm.corpus import with_conflicting_columns, reference_connected_components
from tests.support import assert_same_rows, frame, collect_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(0)
    base = l2_normalise(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:1500], 0.9501, rng),
            rotate_to_cosine(base[1500:2000], 0.9499, rng),
        ]
    )
    vectors_df = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = sorted(collect_rows(find_near_duplicate_vectors(vectors_df)))
    actual_degrees, expected_degrees = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert expected_degrees.sum() == 3000 and (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.99 * expected_degrees.sum()

    small_block_settings = IndexSettings(block_rows=32)
    assert (
        PivotIndex.fit(vectors_df.toDF("id", "embedding"), small_block_settings).parts
        > 1
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, small_block_settings), actual
    )


def test_large_clusters_have_exact_counts_without_all_pairs_comparison(
    spark, nothing_broadcast, monkeypatch
):
    rng = np.random.default_rng(1)
    centres = l2_normalise(rng.normal(size=(200, 32)))
    tight = (0, 600, 0.997)
    borderline = (0, 10, 0.953)
    loose = (1, 80, 0.972)
    clusters = [
        rotate_to_cosine(centres[[centre] * size], cosine, rng)
        for centre, size, cosine in (tight, borderline, loose)
    ]
    vectors = np.vstack([*clusters, centres, centres[[2] * 300], clusters[2][:5] * 3])
    tile_row_counts = []

    def spy_on_tiles(entries, block_rows):
        tile_row_counts.append(tiles(entries, block_rows).filter("id < 600").count())
        return tiles(entries, block_rows)

    monkeypatch.setattr(embedding_dedup, "tiles", spy_on_tiles)
    settings = IndexSettings(block_rows=32)
    result_df = find_near_duplicate_vectors(
        frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), settings
    )
    assert_same_rows(result_df, brute_force_dedup(vectors))
    assert tile_row_counts[0] <= 3 * 600 * settings.posted


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (-3, [1e-300, 1e-300]),
        (-2, [1e300, 1e300]),
        (-1, [1.0, 1.0, 0.0]),
        (20, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [(30, [5.0]), (30, [5.0]), *enumerate(invalid_vectors)]
    expected = [
        (-3, 1, -3, True),
        (-2, 1, -3, False),
        (30, 1, 30, True),
        (30, 1, 30, True),
    ]
    expected += [
        (vec_id, 0, vec_id, True)
        for vec_id in (-1, 20, None, *range(len(invalid_vectors)))
    ]
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(frame(spark, rows, VECTOR_SCHEMA))
        ),
        expected,
    )


def test_indexes_vector_dimensions_missing_from_sample(spark):
    rows = [
        (2 * length + variant, [1.0] * length + [0.1 * variant])
        for length in range(1, 6)
        for variant in (0, 1)
    ]
    result_df = find_near_duplicate_vectors(
        frame(spark, rows, VECTOR_SCHEMA), IndexSettings(max_pivots=1)
    )
    assert_same_rows(
        result_df, [(vec_id, 1, vec_id // 2 * 2, vec_id % 2 == 0) for vec_id, _ in rows]
    )


def test_handles_empty_table(spark):
    assert find_near_duplicate_vectors(frame(spark, [], VECTOR_SCHEMA)).collect() == []
