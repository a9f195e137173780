"""Base classes for all jobs. A job reads from ``source`` and writes its tables under ``output``."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from typing import Any, ClassVar, Generic, Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from eddyline.kernels.calls import Retry
from eddyline.session import JOB_SETTINGS, default_settings, materialize, scratch_dir
from eddyline.sources.feeds import (
    REJECTED_LINES_SCHEMA,
    accepted,
    read_text_files,
    select_feed,
)
from eddyline.sources.files import Folder
from eddyline.sources.inputs import RAW_LINES, Input
from eddyline.sources.tables import AppendTable, SnapshotTable

Table = TypeVar("Table", bound=AppendTable)
Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 6
_SINGLE_ATTEMPT = Retry(attempts=1)


class Output(Generic[Table]):
    """Descriptor that declares a job's output table, stored in a directory named after the attribute.

    The parent directory is read from the job field named by ``under``, falling back to ``output`` if it is unset.
    """

    def __init__(
        self, kind: type[Table], schema: str, under: str = "output", **options: Any
    ):
        self.kind = kind
        self.schema = schema
        self.under = under
        self.options = options

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, job: Job | None, owner: type) -> Table | Self:
        if job is None:
            return self
        table = vars(job)[self.name] = self.open(job.spark, self._root(job))
        return table

    def open(self, spark: SparkSession, output_dir: str) -> Table:
        """Open the table under a job's output directory, for use by downstream consumers."""
        return self.kind(
            spark, f"{output_dir}/{self.name}", self.schema, **self.options
        )

    def _root(self, job: Job) -> str:
        return getattr(job, self.under) or job.output


class Work:
    """Context manager for the scratch tables and writes of a single run or micro-batch.

    Writes run concurrently. Exiting the ``with`` block waits for them and then deletes the scratch tables.
    """

    def __init__(self, spark: SparkSession, version: int | None = None):
        self.spark = spark
        self.version = version
        self._started: list[Future] = []
        self._threads = ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS)
        self._cleanup = ExitStack()

    def keep(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` as a scratch table on shared storage that is deleted when the context exits."""
        folder = Folder(self.spark, scratch_dir(self.spark, "work"))
        self._cleanup.callback(folder.remove)
        return materialize(df, folder.location, partition_by)

    def meanwhile(self, action: Callable[..., Result], *args: Any) -> Future[Result]:
        """Submit an action to a background thread. Use this for work that the next steps do not depend on."""
        future = self._threads.submit(
            inheritable_thread_target(self.spark)(action), *args
        )
        self._started.append(future)
        return future

    def write(
        self, table: AppendTable, df: DataFrame, retry: Retry = _SINGLE_ATTEMPT
    ) -> None:
        """Write ``df`` to ``table`` asynchronously."""
        self.meanwhile(retry.call, table.write, df, self.version)

    def wait(self) -> None:
        """Wait for all submitted actions to finish, raising the first failure."""
        while self._started:
            self._started.pop(0).result()

    def __enter__(self) -> Self:
        self._cleanup.enter_context(default_settings(self.spark, JOB_SETTINGS))
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        with self._cleanup:
            try:
                if exc_type is None:
                    self.wait()
            finally:
                self._threads.shutdown(cancel_futures=True)


@dataclass(kw_only=True)
class Job(ABC):
    """Base class for runnable jobs. Dataclass fields are exposed as command-line options.

    ``reads`` declares the input table expected at ``source``, which is read using ``source_format`` and
    ``source_options``. ``also_reads`` maps the names of path fields to additional inputs, whose files are Parquet.
    """

    reads: ClassVar[Input]
    also_reads: ClassVar[Mapping[str, Input]] = {}

    spark: SparkSession
    source: str
    output: str
    source_format: str = "parquet"
    source_options: Mapping[str, str] | None = None

    @classmethod
    def over(cls, spark: SparkSession, data_dir: str, **options: Any) -> Self:
        """Create a job that reads its input tables from ``data_dir`` and writes to a new scratch directory."""
        input_paths = {
            field: table.path(data_dir)
            for field, table in {"source": cls.reads, **cls.also_reads}.items()
        }
        return cls(
            spark=spark,
            **{**input_paths, "output": scratch_dir(spark, cls.__name__), **options},
        )

    @classmethod
    def tables(cls) -> dict[str, Output]:
        """Return the job's declared tables, keyed by name."""
        return {
            name: member
            for name in dir(cls)
            if isinstance(member := getattr(cls, name, None), Output)
        }

    def read_source(self) -> DataFrame:
        """Read all data currently available at ``source``."""
        return self.reads.read(
            self.spark, self.source, self.source_format, **(self.source_options or {})
        )

    def read_other(self, field: str) -> DataFrame:
        """Read all data currently available for the ``also_reads`` input named by ``field``."""
        return self.also_reads[field].read(self.spark, getattr(self, field))

    @abstractmethod
    def run(self) -> Self:
        """Process all currently available input."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main result from its output tables."""


@dataclass(kw_only=True)
class BatchJob(Job):
    """A job that processes its full input on every run."""

    @abstractmethod
    def process(self, context: Work) -> None:
        """Write the job's output tables."""

    def run(self) -> Self:
        with Work(self.spark) as context:
            self.process(context)
        return self


@dataclass(kw_only=True)
class FileJob(BatchJob):
    """A batch job that reads one feed of raw lines, or plain text files if the source format is ``text``."""

    reads = RAW_LINES
    rejected = Output(SnapshotTable, REJECTED_LINES_SCHEMA)

    feed: str

    def lines(self) -> DataFrame:
        """Read all input lines."""
        if self.source_format == "text":
            return read_text_files(
                self.spark, self.source, **(self.source_options or {})
            )
        return select_feed(self.read_source(), self.feed)

    def well_formed(
        self, context: Work, decode: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Decode all input lines, write invalid ones to the ``rejected`` table, and return the valid records."""
        decoded_df = context.keep(decode(self.lines()))
        context.write(self.rejected, decoded_df.filter("NOT accepted"))
        return accepted(decoded_df)
