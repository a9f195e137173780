"""Test per-source targets and document sampling against a single-pass reference over sorted rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from eddyline.llm.mixing import MixPlan, assign_cyclic_weights, prose_quality_weight
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, frame, collect_rows

WEIGHTS_SCHEMA = "source string, weight double"


def sized(spark, rows):
    return documents(
        spark,
        [
            (doc_id, "w " * num_words, "aa", source)
            for doc_id, num_words, source in rows
        ],
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    docs_df = sized(
        spark,
        [(0, 1, source) for source in (None, "\U0001f600", "～", "a", "B", "", "a")],
    )
    expected = [
        ("", 3.0),
        ("B", 1.0),
        ("a", 2.0),
        ("～", 3.0),
        ("\U0001f600", 1.0),
        (None, 2.0),
    ]
    assert_same_rows(assign_cyclic_weights(docs_df, [3, 1, 2]), expected)


def test_redistributes_excess_budget_from_capped_sources(spark):
    # Of the 1,500-word budget, "a" is capped at 100, then the null source at 800, leaving 600 for "b".
    docs_df = sized(
        spark,
        [
            (0, 50, "a"),
            (1, 500, "b"),
            (2, 400, None),
            (3, 50, "unweighted"),
            (4, 0, "wordless"),
        ],
    )
    weights_df = frame(
        spark,
        [("a", 3.0), ("b", 1.0), (None, 2.0), ("wordless", 9.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    targets = dict(
        collect_rows(
            MixPlan.plan(docs_df, weights_df, budget=1.5)
            .report()
            .select("source", "target")
        )
    )
    assert targets == pytest.approx(
        {"a": 100, "b": 600, None: 800, "unweighted": 0, "wordless": 0}
    )


def test_samples_documents_in_key_order_after_full_epochs(spark, nothing_broadcast):
    rng = random.Random(0)
    docs_df = sized(
        spark,
        [
            (n, rng.randint(1, 60), rng.choice(["hot"] * 3 + ["b", "", None]))
            for n in range(900)
        ],
    )
    mix = MixPlan.plan(
        docs_df, assign_cyclic_weights(docs_df, [2, 1.5, 2, 9]), budget=1.1
    )
    rows = (
        mix.report()
        .join(mix.sized.select("doc_id", "key"), "doc_id")
        .orderBy("key")
        .collect()
    )

    cumulative_size = Counter()
    sampled_size = Counter()
    for row in rows:
        epochs, remainder = divmod(row.target, row.source_size)
        assert row.taken == row.size * (
            epochs + (cumulative_size[row.source] + row.size / 2 <= remainder)
        )
        cumulative_size[row.source] += row.size
        sampled_size[row.source] += row.taken
    assert all(abs(sampled_size[row.source] - row.target) <= 30 for row in rows)
    assert {row.copies for row in rows} == {0, 1, 2}

    resampled_df = MixPlan.plan(
        docs_df.repartition(7),
        assign_cyclic_weights(docs_df, [2, 1.5, 2, 9]),
        budget=1.1,
    ).draw(docs_df)
    assert resampled_df.columns == docs_df.columns
    assert_same_rows(
        resampled_df.select("doc_id"),
        [(row.doc_id,) for row in rows for _ in range(row.copies)],
    )


def test_sampling_probability_scales_with_quality(spark):
    docs_df = sized(spark, [(n, 1, "web") for n in range(9000)])
    quality = expr("array(1.0, 4.0, NULL)[doc_id % 3]")
    sampled_df = MixPlan.plan(
        docs_df, assign_cyclic_weights(docs_df, [1]), budget=0.1, quality=quality
    ).draw(docs_df)
    counts = Counter(row.doc_id % 3 for row in sampled_df.select("doc_id").collect())
    assert counts.total() == 900 and counts[2] == 0 and 3 < counts[1] / counts[0] < 4.5


def test_handles_edge_cases_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 100_000]),
        (3, "one"),
        (None, "no id"),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows)
    mix = MixPlan.plan(
        docs_df,
        assign_cyclic_weights(docs_df, [1]),
        budget=1.6,
        quality=prose_quality_weight(),
    )
    report = mix.report().collect()
    assert len(report) == len(rows) and all(
        row.size <= row.taken <= 2 * row.size for row in report
    )
    assert len({(row.doc_id, row.copies) for row in report}) == len(dict(rows))
    assert mix.draw(docs_df).count() == sum(row.copies for row in report)


def test_handles_empty_table(spark):
    docs_df = documents(spark, [])
    assert (
        MixPlan.plan(docs_df, assign_cyclic_weights(docs_df, [1])).report().collect()
        == []
    )
