"""Sample labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from eddyline.llm.words import sanitized_text


def sample_binary_examples(labelled_docs: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` ids from ``labelled_docs`` (doc_id, text, label), with full texts.

    Rows with a null id or a label other than 0 or 1 are dropped, and the result is deduplicated. The sampled ids are
    broadcast as a filter, which Spark pushes below a join with the labels, so that join shuffles only sampled texts.
    The deduplication shuffle runs only if an id was sampled more than once.
    """
    valid_docs = labelled_docs.select(
        "doc_id", sanitized_text(), col("label").cast("int")
    )
    valid_docs = valid_docs.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    id_hash = xxhash64("doc_id")
    # Fetch one extra row to detect whether the last id is duplicated.
    lowest_hashes = (
        valid_docs.select(id_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_rows + 1)
        .toArrow()
    )
    sampled_hashes = labelled_docs.sparkSession.createDataFrame(
        lowest_hashes[:max_rows]
    )
    sample = valid_docs.filter(id_hash.isin(broadcast(sampled_hashes)))
    return (
        sample
        if len(lowest_hashes["draw"].unique()) == len(lowest_hashes)
        else sample.distinct()
    )
