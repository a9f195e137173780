"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eddyline.operators.slicing import MIN_TASK_ROWS_SETTING
from eddyline.session import default_settings, materialize
from eddyline.sources.inputs import Input
from eddyline.sources.tables import AppendTable
from eddyline.streaming.job import StreamJob

START = datetime(2023, 12, 11, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START`` (midnight UTC)."""
    return START + timedelta(seconds=seconds)


def make_messages(rows: Iterable[Sequence], since: int = 0) -> list[tuple]:
    """Convert rows to messages arriving one second apart, using the offset in seconds as ``msg_id``."""
    return [(second, at(second), *row) for second, row in enumerate(rows, since)]


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a Spark DDL schema."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def write_input_file(
    data_dir: Path, table: Input, rows: Iterable[Sequence] | pa.Table
) -> str:
    """Append ``rows`` as a Parquet file to an input table in ``data_dir`` and return the table's path."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else to_arrow_table(rows, table.schema)
    )
    # Spark ignores the file until it is renamed, so a running job never reads a partial write.
    pq.write_table(arrow_table, table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    )
    return str(table_dir)


def force_hot_key_splitting(spark: SparkSession) -> AbstractContextManager:
    """Force operators to split hot keys even in inputs of a few dozen rows."""
    return default_settings(spark, {MIN_TASK_ROWS_SETTING: "1"})


class RecordingMaterialiser:
    """Materialize DataFrames for an operator and record the nodes of their executed physical plans."""

    def __init__(self):
        self.steps = []

    def __call__(self, df: DataFrame) -> DataFrame:
        df.toArrow()
        self._note(df._jdf.queryExecution().executedPlan())
        return materialize(df)

    def counts(self, node_name: str, metric: str) -> list[int]:
        """Return the value of ``metric`` for each recorded plan node named ``node_name``."""
        return [
            node.metrics().apply(metric).value()
            for node in self.steps
            if node.nodeName() == node_name
        ]

    def _note(self, node) -> None:
        self.steps.append(node)
        if node.nodeName() == "AdaptiveSparkPlan":
            self._note(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            self._note(node.plan())
        for n in range(node.children().size()):
            self._note(node.children().apply(n))


@contextmanager
def running(job: StreamJob) -> Iterator[Callable[[], None]]:
    """Run a job within the context, yielding a function that blocks until all available input is processed."""
    query = job.start(every=timedelta(milliseconds=50))
    try:
        yield query.processAllAvailable
    finally:
        query.stop()


def list_data_files(table: AppendTable) -> list[Path]:
    """Return a table's data files, oldest first."""
    return [
        file
        for part in table.parts()
        for file in sorted(Path(table.folder.child(part.name)).rglob("part-*"))
    ]


def read_text_lines(table: AppendTable) -> list[str]:
    """Read all lines from a table stored in text format."""
    return [
        line
        for file in list_data_files(table)
        for line in file.read_text().splitlines()
    ]


def database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as a list of tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two results are equal as multisets of rows, allowing for floating-point rounding error."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame | pa.Table) else actual,
        key=_sort_key,
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row} where {expected_row} was expected ({len(actual_rows)} rows found, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows found, {len(expected_rows)} expected"
