"""Append-only reports for downstream consumers, stored as plain files in a partitioned directory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from eddyline.operators.ranking import top_k
from eddyline.sources.files import Folder
from eddyline.sources.formats import FileFormat


@dataclass(frozen=True)
class Report:
    """A dataset with ``schema`` at ``location``, partitioned by ``folder_by``. It requires no custom reader.

    Each key is first written as ``revision`` 0. If its values change later, the new row is appended as the next
    revision. Writes are idempotent, so an interrupted write can be completed by retrying it.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    folder_by: str
    file_format: FileFormat

    def update(self, df: DataFrame) -> None:
        """Append new or changed rows. ``df`` must have one row per key and no nulls."""
        current = self._latest(
            self._all_revisions().join(
                df.select(*self.keys), list(self.keys), "left_semi"
            )
        )
        changes = df.join(current, df.columns, "left_anti")
        updates = changes.join(
            current.select(*self.keys, "revision"), list(self.keys), "left"
        )
        updates = updates.withColumn(
            "revision", expr("coalesce(revision + 1, 0)")
        ).select(*self._empty().columns)
        writer = updates.hint("rebalance", self.folder_by).write.partitionBy(
            self.folder_by
        )
        writer.save(
            self.location, self.file_format.name, "append", **self.file_format.options
        )

    def read(self) -> DataFrame:
        """Return the latest revision of each key."""
        return self._latest(self._all_revisions()).drop("revision")

    def _latest(self, revisions: DataFrame) -> DataFrame:
        return top_k(revisions, self.keys, ["revision DESC"], 1).drop("place")

    def _empty(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{self.schema}, revision int>>))"
        )

    def _all_revisions(self) -> DataFrame:
        empty_df = self._empty()
        if not any(
            name.startswith(f"{self.folder_by}=")
            for name in Folder(self.spark, self.location).names()
        ):
            return empty_df
        reader = self.spark.read.options(
            **self.file_format.options, **self.file_format.read_options
        )
        return reader.load(
            self.location, self.file_format.name, empty_df.schema
        ).select(*empty_df.columns)
