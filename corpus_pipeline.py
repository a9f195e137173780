"""Corpus preprocessing pipeline: quality filtering, language ID, deduplication, source mixing and BPE tokenization.

Each stage reads the previous stage's output, fits any statistics it needs on those rows only, and is written to the
shared checkpoint directory before the next stage starts. All stages except the last preserve the input columns,
including extra ones. An empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size, struct

from eddyline.llm.language_id import UNDETERMINED, fit_language_identifier
from eddyline.llm.minhash_dedup import drop_near_duplicates
from eddyline.llm.odd_sketch import SimilaritySettings
from eddyline.llm.quality_rules import assess_quality, fit_references
from eddyline.llm.queries import read_table, plan_standard_mix, load_standard_tokenizer
from eddyline.llm.scratch import scratch_tables
from eddyline.llm.words import sanitized_text
from eddyline.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or atypical of their language. Duplicate rows get the same result."""
    return (
        assess_quality(_pack_rows(docs), fit_references(docs), carry=["row"])
        .filter("kept")
        .select("row.*")
    )


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have an ambiguous language prediction.

    All texts are dropped if no row has a language label. Otherwise, a null or incorrect ``lang`` does not cause a
    document to be dropped, and is left unchanged.
    """
    predictions_df = fit_language_identifier(docs).identify(
        _pack_rows(docs), carry=["row"]
    )
    return predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    ).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the row with the smallest id.

    Rows with no words or no id are never treated as duplicates.
    """
    return drop_near_duplicates(docs, SimilaritySettings(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times according to the standard mix. Null is treated as its own source."""
    return plan_standard_mix(docs).draw(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as token ``ids`` and check the round trip. Null text counts as empty."""
    hashed_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        sha2(sanitized_text(), 256).alias("text_sha256"),
    )
    tokens_df = load_standard_tokenizer().round_trip(
        hashed_df, carry=["doc_id", "lang", "source", "text_sha256"]
    )
    lossless = sha2("decoded", 256) == col("text_sha256")
    n_tokens = size("ids").cast("long")
    return tokens_df.select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "ids",
        lossless.alias("lossless"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_clear_languages),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, then delete the intermediate tables."""
    *filter_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark) as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so its column names cannot collide with columns added by an operator."""
    return docs.select(struct("*").alias("row"), "text", "lang")
