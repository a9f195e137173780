"""Queries that run each corpus operator with production settings on a full table from an input directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, octet_length, sha1, sha2, size

from eddyline.llm.bpe import BytePairTokenizer
from eddyline.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from eddyline.llm.language_id import fit_language_identifier
from eddyline.llm.lexicon_learning import learn_lexicon
from eddyline.llm.minhash_dedup import near_duplicates
from eddyline.llm.mixing import MixPlan, assign_cyclic_weights, prose_quality_weight
from eddyline.llm.odd_sketch import SimilaritySettings
from eddyline.llm.quality_classifier import fit_quality_classifier
from eddyline.llm.quality_rules import fit_and_assess
from eddyline.llm.sharding import ShardTable
from eddyline.llm.warc import Archive, extract_header_field, extract_page_id
from eddyline.session import scratch_dir

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_standard_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the 50,257-token byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return BytePairTokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"
    )


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus word count, with cyclic 3:1:2 source weights and at most two epochs per source."""
    return MixPlan.plan(
        docs,
        assign_cyclic_weights(docs, [3, 1, 2]),
        budget=1.5,
        max_epochs=2,
        quality=prose_quality_weight(),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), IndexSettings(min_cosine=0.95)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon extended from the labels, with one third held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, folds=3)
    lexicon = learn_lexicon(
        _read_labelled_docs(spark, data_dir, "toxic").filter(~held_out),
        threshold=TOXICITY_THRESHOLD,
    )
    return _select_predictions(
        lexicon.score(docs), held_out, TOXICITY_THRESHOLD, "n_hits", "density"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 64 shards and read back each document's shard assignment."""
    sharded_docs = ShardTable.fill(NUM_SHARDS).write(
        read_table(spark, data_dir, "documents"), scratch_dir(spark, "shards")
    )
    return sharded_docs.select(
        "doc_id", "slot", "shard", octet_length("text").cast("long").alias("text_bytes")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokens = load_standard_tokenizer().round_trip(
        read_table(spark, data_dir, "documents")
    )
    return tokens.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained on the labels, with one fifth held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    classifier = fit_quality_classifier(
        _read_labelled_docs(spark, data_dir, "quality").filter(~held_out)
    )
    return _select_predictions(classifier.score(docs), held_out, QUALITY_THRESHOLD)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at 85% or higher Jaccard similarity of three-word shingles."""
    return near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, percent=85),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, rebuild their WARC records, and extract each record's metadata from the rebuilt bytes."""
    archive = Archive(spark, scratch_dir(spark, "archive")).write_pages(
        read_table(spark, data_dir, "pages")
    )
    record = col("record")
    return archive.records().select(
        extract_page_id(extract_header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        extract_header_field(record, "WARC-Type").alias("record_type"),
        extract_page_id(extract_header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using classifiers trained on the documents, with one quarter held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    predictions = fit_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the references fitted on the corpus, and quality filter result."""
    return fit_and_assess(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).report()


def _in_fold(fold: int, folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % folds == fold


def _read_labelled_docs(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col(label).alias("label")
    )
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .join(labels, "doc_id")
    )


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
