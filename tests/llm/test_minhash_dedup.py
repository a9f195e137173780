"""Test MinHash deduplication against brute-force pairwise Jaccard similarity of unhashed shingle sets."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from eddyline.llm import minhash_dedup
from eddyline.llm.batches import to_matrix
from eddyline.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from eddyline.llm.odd_sketch import SimilaritySettings, build_shingle_sets
from eddyline.llm.tiles import tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    reference_connected_components,
)
from tests.support import assert_same_rows


def reference_shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {()}


def brute_force_dedup(
    rows: list[tuple[int, str | None]], similarity: SimilaritySettings
) -> list[tuple]:
    shingle_sets = {
        doc_id: reference_shingles(text, similarity.shingle_words)
        for doc_id, text in rows
    }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if a and 100 * len(a & b) >= similarity.percent * (len(a) + len(b) - len(a & b))
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


@given(
    st.lists(st.text("aAbéÉ \t\n\x0c\x1f\xa0", max_size=24), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashed_shingle_overlap_matches_reference(texts, width):
    shingle_sets = zip(
        build_shingle_sets(texts, width),
        (reference_shingles(text, width) for text in texts),
    )
    for (hashed, reference), (
        other_hashed,
        other_reference,
    ) in itertools.combinations_with_replacement(shingle_sets, 2):
        assert len(hashed) == len(reference)
        assert len(np.intersect1d(hashed, other_hashed)) == len(
            reference & other_reference
        )


@pytest.mark.parametrize(
    ("shared", "tolerance"), [(160, 0.04), (180, 0.03), (196, 0.013), (200, 0)]
)
def test_odd_sketches_estimate_high_similarity_within_tolerance(shared, tolerance):
    similarity = SimilaritySettings(shingle_words=1)
    num_unshared = (200 - shared) // 2
    texts = [
        " ".join(f"{pair}.{n}" for n in range(start, start + 200 - num_unshared))
        for pair in range(200)
        for start in (0, num_unshared)
    ]
    _, _, sketches, buckets = similarity.describe(texts)
    estimates = similarity.estimate(to_matrix(sketches)[::2], to_matrix(sketches)[1::2])
    assert np.sqrt(np.mean((estimates - shared / 200) ** 2)) <= tolerance
    assert estimates.min() >= similarity.lowest_estimate
    assert (to_matrix(buckets)[::2] == to_matrix(buckets)[1::2]).any(axis=1).all()


@pytest.mark.parametrize("percent", [30, 80, 85, 100])
def test_lsh_banding_bounds_false_negative_rate(percent):
    num_bands, rows_per_band = SimilaritySettings(percent=percent).banding
    assert (
        num_bands * rows_per_band <= 256
        and (1 - (percent / 100) ** rows_per_band) ** num_bands <= 1e-5
    )


def test_handles_edge_cases_transitive_duplicates_and_threshold_boundary(spark):
    similarity = SimilaritySettings(shingle_words=3, percent=85)
    long_text = generate_text("long", 60_000)
    chain = list(
        itertools.accumulate(
            range(8),
            lambda text, step: mutate_text(text, step, 2),
            initial=generate_text("chain"),
        )
    )
    # 17 of 20 shared shingles is exactly the 85% threshold; 16 of 19 is just below it.
    boundary_texts = [
        " ".join(f"{prefix}{n}" for n in range(count))
        for prefix, count in zip("ppqq", (22, 19, 21, 18))
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO \t Words",
        "É",
        "é",
        long_text,
        mutate_text(long_text, 0, 50),
        *chain[::-1],
        *boundary_texts,
    ]
    rows = [*enumerate(texts, -5), (2**63 - 1, "ONE"), (100, "twice"), (100, "twice")]
    expected = [*brute_force_dedup(rows, similarity), (None, 1, None, True)]
    assert_same_rows(
        near_duplicates(documents(spark, [*rows, (None, "one")]), similarity), expected
    )


def test_links_large_clusters_without_all_pairs_comparison(
    spark, nothing_broadcast, monkeypatch
):
    texts = [generate_text("exact")] * 100 + [
        mutate_text(generate_text("near", 200), n, 1) for n in range(400)
    ]
    texts += [mutate_text(generate_text("loose"), n, 1 + n % 3) for n in range(30)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, 60)}" for n in range(60)
    ]
    rows, tile_row_counts = list(enumerate(texts)), []

    def spy_on_tiles(entries, block_rows):
        tile_row_counts.append(tiles(entries, block_rows).filter("id < 500").count())
        return tiles(entries, block_rows)

    monkeypatch.setattr(minhash_dedup, "tiles", spy_on_tiles)
    assert_same_rows(
        near_duplicates(documents(spark, rows), block_rows=8),
        brute_force_dedup(rows, SimilaritySettings()),
    )
    assert tile_row_counts[0] < 400


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, generate_text(0)),
        (2, mutate_text(generate_text(0), 0, 1)),
        (4, generate_text(1)),
        (4, generate_text(1)),
        (5, None),
        (6, None),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_handles_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
