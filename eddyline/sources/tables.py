"""Versioned file-based tables with idempotent writes, so jobs can safely retry after a failure.

Every write is a standard Spark write to a new subdirectory, a *part*, whose name encodes the version range it
covers: ``v7-7`` holds the rows of write 7, and ``v0-7`` the full table as of that write. A part is committed
once Spark has written its ``_SUCCESS`` marker, so readers never see a partial write, and writing an existing
version is a no-op. The table class defines how parts are merged. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from eddyline.sources.files import Folder
from eddyline.sources.formats import PARQUET, FileFormat

COMPACTION_THRESHOLD = 8

_PART_NAME = re.compile(r"v(\d+)-(\d+)-[0-9a-f]+")


class Part(NamedTuple):
    """A subdirectory that holds the combined changes of versions ``first`` through ``last``."""

    first: int
    last: int
    name: str


class AppendTable:
    """A table where every write appends rows. Data files are immutable.

    With ``merge_every``, that many parts of a similar age are compacted into one, so a long-running job keeps
    few parts and rewrites each row only a logarithmic number of times. A writer deletes its own superseded
    parts ``versions_kept`` writes later, which gives readers time to finish; None disables this cleanup.
    Sorting files on a key with ``sort_by`` lets a lookup skip all but one page.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        *,
        file_format: FileFormat = PARQUET,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        merge_every: int | None = None,
        versions_kept: int | None = 8,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._columns = schema
        self._format = file_format
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._merge_every = merge_every
        self._versions_kept = versions_kept
        self._own_parts: list[Part] = []

    @cached_property
    def schema(self) -> StructType:
        """The table schema. Writes select these columns by name and cast them to these types."""
        return StructType.fromDDL(self._columns)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the given version, by default the next one."""
        version = self.next_version() if version is None else version
        self._add_part(df, version, version)
        while parts_to_compact := self._parts_to_merge(version):
            self._add_part(
                self._content(parts_to_compact), parts_to_compact[0].first, version
            )

    def overwrite(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents with ``df`` as of the given version."""
        self._add_part(df, 0, self.next_version() if version is None else version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot just before the given version."""
        return self._content(self.parts(before))

    def written(self, version: int, until: int | None = None) -> DataFrame:
        """Return the rows of a recent ``write``, or of all writes from ``version`` to ``until`` (exclusive)."""
        versions = range(version, version + 1 if until is None else until)
        delta_parts = (
            part
            for part in self._newest_first()
            if part.first == part.last and part.last in versions
        )
        return self._load(list(filter(self._is_finished, delta_parts)))

    def parts(self, before: int | None = None) -> list[Part]:
        """List the parts of the current snapshot, or of the one before the given version, oldest first."""
        active_parts: list[Part] = []
        for part in self._newest_first():
            if (before is None or part.last < before) and self._is_finished(part):
                active_parts.append(part)
                before = part.first
        return active_parts[::-1]

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return next(
            (part.last + 1 for part in self._newest_first() if self._is_finished(part)),
            0,
        )

    def has(self, version: int) -> bool:
        """Return whether the given version or a later one has been committed."""
        return version < self.next_version()

    def _newest_first(self) -> list[Part]:
        """List all parts, committed or not, by descending last version. Ties go to the widest version range."""
        matches = filter(None, map(_PART_NAME.fullmatch, self.folder.names()))
        parts = (Part(int(match[1]), int(match[2]), match[0]) for match in matches)
        return sorted(parts, key=lambda part: (-part.last, part))

    def _is_finished(self, part: Part) -> bool:
        return self.folder.has(f"{part.name}/_SUCCESS")

    def _find(self, first: int, last: int) -> Part | None:
        attempts = (
            part
            for part in self._newest_first()
            if (part.first, part.last) == (first, last)
        )
        return next(filter(self._is_finished, attempts), None)

    @cached_property
    def _empty(self) -> DataFrame:
        return self.spark.sql(
            f"SELECT r.* FROM (SELECT CAST(NULL AS {self.schema.simpleString()}) AS r) LIMIT 0"
        )

    def _content(self, parts: Sequence[Part]) -> DataFrame:
        return self._load(parts)

    def _load(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self._empty
        paths = [self.folder.child(part.name) for part in parts]
        reader = self.spark.read.format(self._format.name).schema(self.schema)
        reader = reader.options(**self._format.options, **self._format.read_options)
        if not self._partition_by:
            return reader.load(paths)
        return reduce(DataFrame.unionByName, map(reader.load, paths)).select(
            *self.schema.names
        )

    def _add_part(self, df: DataFrame, first: int, last: int) -> None:
        if self._find(first, last):
            return
        part = Part(first, last, f"v{first}-{last}-{uuid.uuid4().hex[:12]}")
        typed_df = df.selectExpr(
            *(
                f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
                for field in self.schema
            )
        )
        if self._sort_by:
            typed_df = typed_df.sortWithinPartitions(
                *self._partition_by, *self._sort_by
            )
        writer = typed_df.write.format(self._format.name).options(
            **self._format.options
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            self.folder.child(part.name), partitionBy=self._partition_by or None
        )
        self._own_parts.append(part)
        if self._versions_kept is not None and first < last:
            self._remove_own_replaced_parts(as_of=last - self._versions_kept)

    def _parts_to_merge(self, version: int) -> list[Part]:
        """Return the last ``merge_every`` parts, unless the oldest spans over half as many versions as the rest."""
        if self._merge_every is None:
            return []
        latest = self.parts(version + 1)[-self._merge_every :]
        is_due = (
            len(latest) == self._merge_every
            and 2 * (latest[0].last - latest[0].first) < version - latest[0].last
        )
        return latest if is_due else []

    def _remove_own_replaced_parts(self, as_of: int) -> None:
        active_parts = set(self.parts(as_of + 1))
        for part in [
            part
            for part in self._own_parts
            if part.last <= as_of and part not in active_parts
        ]:
            Folder(self.spark, self.folder.child(part.name)).remove()
            self._own_parts.remove(part)


class SnapshotTable(AppendTable):
    """A table that is fully overwritten on every write."""

    def write(self, df: DataFrame, version: int | None = None) -> None:
        self.overwrite(df, version)

    def initialise(self, df: DataFrame) -> None:
        """Write ``df`` as version 0. If an earlier run already did so, ``df`` is not evaluated."""
        self.overwrite(df, 0)


class ExportTable(AppendTable):
    """A table for downstream consumers. Its ``_CURRENT`` manifest lists the active subdirectories, one per line."""

    def _add_part(self, df: DataFrame, first: int, last: int) -> None:
        super()._add_part(df, first, last)
        self.folder.write_note(
            "_CURRENT", "".join(f"{part.name}\n" for part in self.parts())
        )


class KeyedTable(AppendTable):
    """A table with one row per key, where every write is an upsert. Keys must be unique within a write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        *,
        keys: Sequence[str],
        **options,
    ):
        super().__init__(
            spark, location, schema, **{"merge_every": COMPACTION_THRESHOLD, **options}
        )
        self.keys = list(keys)

    @property
    def values(self) -> list[str]:
        """The names of the non-key columns."""
        return [name for name in self.schema.names if name not in self.keys]

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read one row per key, optionally filtered to the non-null full or partial keys in ``among``."""
        return self._content(self.parts(before), among)

    def _content(
        self, parts: Sequence[Part], among: DataFrame | None = None
    ) -> DataFrame:
        if not parts:
            return self._empty
        df = reduce(
            DataFrame.union,
            (
                self._load([part]).withColumn("_version", lit(part.last))
                for part in parts
            ),
        )
        if among is not None:
            join_keys = [name for name in self.keys if name in among.columns]
            df = df.join(among.select(*join_keys).distinct(), join_keys, "left_semi")
        if len(parts) > 1:
            df = df.groupBy(*self.keys).agg(
                *(self._combine(name).alias(name) for name in self.values)
            )
        return df.select(*self.schema.names)

    def _combine(self, column: str) -> Column:
        return max_by(column, "_version")


class CounterTable(KeyedTable):
    """A keyed table where every write increments the stored values. New keys start from zero."""

    def _combine(self, column: str) -> Column:
        return F.sum(column)
