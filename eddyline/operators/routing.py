"""Route rows to numbered outputs or consumers."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, struct, when


class Route(NamedTuple):
    """A routing rule that assigns its name and output number to rows matching the SQL ``condition``."""

    name: str
    output_number: int
    condition: str


def route(df: DataFrame, routes: Sequence[Route]) -> DataFrame:
    """Add ``route`` and ``output_number`` from each row's first matching route. Unmatched rows are dropped."""
    route_exprs = (
        when(
            expr(condition),
            struct(lit(name).alias("route"), lit(output_number).alias("output_number")),
        )
        for name, output_number, condition in routes
    )
    return (
        df.withColumn("_route", coalesce(*route_exprs))
        .filter("_route IS NOT NULL")
        .select(*df.columns, "_route.*")
    )


def replicate(df: DataFrame, num_consumers: int) -> DataFrame:
    """Return one copy of each row per ``consumer``, numbered from 0."""
    if num_consumers < 1:
        raise ValueError("there must be at least one consumer")
    return df.selectExpr("*", f"explode(sequence(0, {num_consumers - 1})) AS consumer")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input, which may be a single row group, across all cores before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df
