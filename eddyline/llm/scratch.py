"""Intermediate tables in the cluster's shared checkpoint directory. They truncate lineage and survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from eddyline.session import (
    SHUFFLE_PARTITIONS,
    Materialiser,
    default_settings,
    materialize,
    scratch_dir,
    shuffle_width,
)
from eddyline.sources.files import Folder

# Rows containing text or vectors are wide, so limit Arrow batches by size in bytes.
WIDE_ROW_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that writes a DataFrame to a scratch table and reads it back. The tables are deleted on exit."""
    folder = Folder(spark, scratch_dir(spark, "corpus"))
    table_ids = itertools.count()
    try:
        with default_settings(
            spark, {**WIDE_ROW_CONF, SHUFFLE_PARTITIONS: str(shuffle_width(spark))}
        ):
            yield lambda df: materialize(df, folder.child(str(next(table_ids))))
    finally:
        folder.remove()
