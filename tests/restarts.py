"""Helpers for running streaming jobs with incremental input, restarts and a simulated crash between writes."""

from __future__ import annotations

import dataclasses
import itertools
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from eddyline.sources.inputs import Input
from eddyline.streaming.job import MicroBatch, StreamJob
from tests.generated import SPAN
from tests.support import START, at, write_input_file

_BATCH_BOUNDARIES = (0, 0.34, 0.69, 1)


def _arrives_between(start_fraction: float, end_fraction: float) -> pc.Expression:
    return (pc.field("arrived_at") >= START + SPAN * start_fraction) & (
        pc.field("arrived_at") < START + SPAN * end_fraction
    )


def crash_after_partial_write(job: StreamJob) -> None:
    """Run the job's next micro-batch, skipping every second write, and then make it fail."""
    failing_job = dataclasses.replace(job)
    write_counter = itertools.count()

    def process_and_crash(batch: MicroBatch) -> None:
        original_write = batch.write
        batch.write = lambda *args: (
            None if next(write_counter) % 2 else original_write(*args)
        )
        type(job).process(failing_job, batch)
        batch.wait()
        raise RuntimeError("planned crash")

    failing_job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="planned crash"):
        failing_job.start().awaitTermination()


@contextmanager
def interrupted_streams(
    tables: dict[Input, pa.Table], data_dir: str, landing: Path
) -> Iterator[None]:
    """Patch jobs that read ``data_dir`` to ingest their input over three runs and crash during the second."""
    original_run = StreamJob.run
    job_counter = itertools.count()

    def run_with_restarts(job: StreamJob) -> StreamJob:
        if job.source != job.reads.path(data_dir):
            return original_run(job)
        input_dir = landing / str(next(job_counter))
        streams = {
            "source": job.reads,
            **{name: job.also_reads.get(name) for name in ("control", "ratings")},
        }
        for batch_index, (start, end) in enumerate(
            itertools.pairwise(_BATCH_BOUNDARIES)
        ):
            arrival_filter = _arrives_between(start, end)
            input_paths = {
                name: write_input_file(
                    input_dir, table, tables[table].filter(arrival_filter)
                )
                for name, table in streams.items()
                if table
            }
            job = dataclasses.replace(job, **input_paths)
            if batch_index == 1:
                crash_after_partial_write(job)
            else:
                original_run(job)
        return job

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "run", run_with_restarts)
        yield


@contextmanager
def trickling_streams(
    tables: dict[Input, pa.Table], data_dir: str, landing: Path, batches: int
) -> Iterator[None]:
    """Patch jobs that read ``data_dir`` to ingest their source as ``batches`` micro-batches in a single run.

    All other inputs are available from the start.
    """
    original_run = StreamJob.run
    job_counter = itertools.count()

    def run_in_batches(job: StreamJob) -> StreamJob:
        if job.source != job.reads.path(data_dir):
            return original_run(job)
        input_dir = landing / str(next(job_counter))
        for n in range(batches):
            source_path = write_input_file(
                input_dir,
                job.reads,
                tables[job.reads].filter(
                    _arrives_between(n / batches, (n + 1) / batches)
                ),
            )
        for n, file in enumerate(sorted(Path(source_path).iterdir())):
            os.utime(file, (at(n).timestamp(),) * 2)
        return original_run(
            dataclasses.replace(job, source=source_path, files_per_batch=1)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "run", run_in_batches)
        yield
