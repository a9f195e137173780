"""Test the corpus queries and the pipeline on the sample tables."""

from __future__ import annotations

import hashlib
import os
import subprocess
import sys
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, every
from tokenizers import Tokenizer

import corpus_pipeline
from eddyline.llm import __main__ as command
from eddyline.llm import queries, statements
from eddyline.llm.bpe import BytePairTokenizer
from eddyline.llm.embedding_dedup import PivotIndex
from eddyline.llm.language_id import LanguageIdentifier
from eddyline.llm.linear import Ftrl
from eddyline.llm.odd_sketch import SimilaritySettings
from eddyline.llm.quality_classifier import QualityClassifier
from eddyline.llm.toxicity import Lexicon
from eddyline.session import materialize
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    junk,
    generate_text,
)
from tests.support import assert_same_rows, database

QUERY_NAMES = (
    "text_duplicates embedding_duplicates toxicity_scores quality_verdicts source_mix document_languages "
    "quality_scores archived_pages token_digests document_shards"
).split()


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict[str, Future]:
    def materialize_query(name: str):
        return materialize(getattr(queries, name)(spark, sample_dir))

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(materialize_query, name) for name in QUERY_NAMES}


@pytest.fixture(scope="module")
def beside(spark, sample_dir, results):
    def join_result_with_table(name: str, table: str):
        return (
            results[name]
            .result()
            .join(queries.read_table(spark, sample_dir, table), "doc_id")
            .toArrow()
            .to_pandas()
        )

    return join_result_with_table


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("embedding_duplicates", "EMBEDDING_DUPLICATES"),
        ("text_duplicates", "TEXT_DUPLICATES"),
        ("archived_pages", "ARCHIVED_PAGES"),
        ("quality_verdicts", "BASE_QUALITY"),
    ],
)
def test_results_match_reference_sql(results, sample_dir, name, statement):
    expected = database(sample_dir).sql(getattr(statements, statement))
    assert_same_rows(
        results[name].result().select(*expected.columns), expected.fetchall()
    )


@pytest.mark.parametrize(
    ("name", "label"), [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_per_class_recall_on_held_out_documents(beside, name, label):
    pdf = beside(name, "labels").query("held_out")
    assert (pdf.predicted == pdf[label]).groupby(pdf[label]).mean().min() >= 0.8


def test_language_accuracy_on_held_out_documents(beside):
    pdf = beside("document_languages", "documents").query("held_out")
    assert (pdf.lang_pred == pdf.lang).mean() >= 0.98


def test_quality_rules_agree_with_labels(beside):
    pdf = beside("quality_verdicts", "labels").query("n_words >= 50")
    assert (pdf.kept == pdf.quality).groupby(pdf.quality).mean().min() >= 0.95


def test_token_digests_match_reference(beside):
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    for row in beside("token_digests", "documents").itertuples():
        ids = reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row.text)
        ]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [
            len(ids),
            *digests,
        ]


def test_source_mix_meets_targets_within_tolerance(results):
    pdf = results["source_mix"].result().toArrow().to_pandas()
    source_stats = pdf.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * pdf["size"].sum())
    assert np.all(
        abs(source_stats.taken - source_stats.target) <= source_stats["size"] / 2
    )


def test_every_document_is_in_exactly_one_shard(results, sample_dir):
    expected = (
        database(sample_dir)
        .sql("SELECT doc_id, strlen(text) FROM documents")
        .fetchall()
    )
    assert_same_rows(
        results["document_shards"].result().select("doc_id", "text_bytes"), expected
    )


def test_cli_writes_query_result(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda settings: spark)
    command.main(["token_digests", small_dir, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        output_df.count() == queries.read_table(spark, small_dir, "documents").count()
    )


def test_models_unpickle_without_package_installed(tmp_path):
    model_classes = [
        BytePairTokenizer,
        PivotIndex,
        LanguageIdentifier,
        Ftrl,
        SimilaritySettings,
        QualityClassifier,
        Lexicon,
    ]
    load_script = "import pickle, sys; sys.modules['eddyline'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=cloudpickle.dumps(model_classes),
        cwd=tmp_path,
        check=True,
    )


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [
        (n, generate_text(n, 100, lang), lang, ["a", "b", None][n // 3 % 3])
        for n, lang in enumerate([*LANGUAGES] * 20)
    ]
    clean_rows += [(60, generate_text("long", 50_000), None, "long")]
    duplicate_rows = [
        (100, clean_rows[0][1]),
        (101, mutate_text(clean_rows[3][1], 0, 1)),
        clean_rows[6],
    ]
    low_quality_rows = list(enumerate([*EDGE_CASE_TEXTS, *map(junk, range(4))], 200))
    docs_df = documents(spark, [*clean_rows, *duplicate_rows, *low_quality_rows])
    stages = dict(corpus_pipeline.STAGES)

    def run_and_check_stage(name: str, input_df, expected: list[tuple]):
        output_df = materialize(stages[name](spark, input_df, "unused"))
        assert output_df.columns == docs_df.columns
        assert_same_rows(
            output_df.select("doc_id", "text"), [row[:2] for row in expected]
        )
        return output_df

    filtered_df = run_and_check_stage(
        "quality_rules", docs_df, [*clean_rows, *duplicate_rows]
    )
    identified_df = run_and_check_stage(
        "language_id",
        filtered_df.union(documents(spark, [(300, "1 2"), (301, None)])),
        [*clean_rows, *duplicate_rows],
    )
    deduplicated_df = run_and_check_stage("near_duplicates", identified_df, clean_rows)
    mixed_df = materialize(
        stages["source_mix"](spark, deduplicated_df.where("doc_id < 60"), "unused")
    )
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert (
        mixed_df.columns == docs_df.columns
        and copy_counts.total() == 90
        and {copy_counts[n] for n in range(60)} == {0, 1, 2}
    )
    token_rows = stages["bpe_tokens"](
        spark, mixed_df.union(documents(spark, [(301, None)])), "unused"
    ).collect()
    assert Counter(
        row.doc_id
        for row in token_rows
        if row.lossless and row.n_tokens == len(row.ids)
    ) == {**copy_counts, 301: 1}


def test_pipeline_runs_end_to_end(spark, small_dir):
    tokens_df = corpus_pipeline.run(spark, small_dir)
    assert all(
        tokens_df.agg(
            count_distinct("doc_id") > 100, F.min("n_tokens") >= 50, every("lossless")
        ).first()
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
