"""Replay a stored table through a streaming job over several runs, in arrival order.

A stored table's files are unordered, so a job could otherwise only process it as a single micro-batch.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from eddyline.session import scratch_dir
from eddyline.streaming.job import StreamJob

Replayed = TypeVar("Replayed", bound=StreamJob)


def replay(job: Replayed, df: DataFrame, parts: int) -> Replayed:
    """Split ``df`` by arrival time into ``parts`` roughly equal chunks and use them in place of the job's source.

    The job requires a fresh checkpoint. It stops after each chunk and resumes from the checkpoint for the next.
    """
    arrival_micros = unix_micros("arrived_at")
    quantiles = [part / parts for part in range(1, parts)]
    boundaries = (
        df.select(arrival_micros.alias("instant")).approxQuantile(
            "instant", quantiles, 0.02 / parts
        )
        if quantiles
        else []
    )
    job = replace(
        job,
        source=scratch_dir(job.spark, "landing"),
        source_format="parquet",
        files_per_batch=None,
    )
    for start, end in pairwise([-(2**63), *map(int, boundaries), 2**63 - 1]):
        df.filter((arrival_micros >= start) & (arrival_micros < end)).write.mode(
            "append"
        ).parquet(job.source)
        job.run()
    return job
