"""Command-line interface: one subcommand per job, plus ``query``, ``sql`` and ``table`` for inspecting data."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import pkgutil
import re
import types
import typing
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from eddyline.functions.time import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from eddyline.job import Job
from eddyline.plans import catalog
from eddyline.plans.views import register_views
from eddyline.session import build_session
from eddyline.sources.sinks import CONSOLE, FILE_FORMATS, Sink
from eddyline.streaming.job import State, StreamJob

_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}
_EVERY_HELP = "keep running and trigger this often, like 10s; without it the command ends when it has caught up"
_SHARED_OPTION_HELP = {
    "source": "a path, kafka://servers/topic for a stream, or jdbc:...#table for a batch",
    "source_format": "Spark's name for the format of the source's files, or text for plain lines",
    "source_options": "options for Spark's reader, like header=true",
    "output": "the folder for the job's tables",
    "checkpoint": "the folder for the job's progress and state; use it again to resume",
    "files_per_batch": "the most source files per micro-batch; a job that needs arrival order stops if they break it",
    "control": "a path or a topic with the control messages",
    "feed": "the feed to take from a table of raw lines; for a topic, its name",
    "strict": "stop at a malformed line instead of setting it aside",
}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``250ms``, ``5s``, ``10m``, ``12h`` or ``30d``."""
    if not (match := re.fullmatch(rf"(\d+)({'|'.join(_UNITS)})", text)):
        raise ValueError(text)
    return int(match[1]) * _UNITS[match[2]]


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def setting(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` pair."""
    name, value = text.split("=", 1)
    return name, value


def watermark(text: str) -> tuple[str, timedelta]:
    """Read a time column with its delay, like ``user_behavior.ts=5s``."""
    column, delay = setting(text)
    return column, duration(delay)


class _StoreDictAction(argparse.Action):
    def __call__(self, parser, namespace, pairs, option_string=None) -> None:
        setattr(namespace, self.dest, dict(pairs))


_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    timedelta: {"type": duration},
    datetime: {"type": instant},
    tuple[str, ...]: {"nargs": "+"},
    Mapping[str, str]: {
        "nargs": "+",
        "type": setting,
        "action": _StoreDictAction,
        "metavar": "NAME=VALUE",
    },
}
_PYTHON_OBJECT_KWARGS = {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"}


def _get_option_fields(job_type: type[Job]) -> list[dataclasses.Field]:
    return [
        field
        for field in dataclasses.fields(job_type)
        if field.init and field.name != "spark"
    ]


def _add_job_options(parser: argparse.ArgumentParser, job_type: type[Job]) -> None:
    hints = typing.get_type_hints(job_type)
    for field in _get_option_fields(job_type):
        hint = hints[field.name]
        if typing.get_origin(hint) in (types.UnionType, typing.Union):
            hint = typing.get_args(hint)[0]
        default_help = (
            ""
            if field.default in (None, dataclasses.MISSING)
            else "(default: %(default)s)"
        )
        parser.add_argument(
            f"--{field.name.replace('_', '-')}",
            default=field.default,
            required=field.default is dataclasses.MISSING,
            help=f"{_SHARED_OPTION_HELP.get(field.name, '')} {default_help}".strip(),
            **_ARGPARSE_KWARGS_BY_TYPE.get(hint, _PYTHON_OBJECT_KWARGS),
        )
    if issubclass(job_type, StreamJob):
        parser.add_argument("--every", type=duration, help=_EVERY_HELP)
    parser.set_defaults(run=partial(_run_job, job_type))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, exposing each job's fields as options of its subcommand."""
    parser = argparse.ArgumentParser(
        prog="eddyline", description="Event analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    sink_parser = argparse.ArgumentParser(add_help=False)
    sink_parser.add_argument(
        "--to",
        default=CONSOLE,
        help="console, discard, a new folder, a topic or a database table",
    )
    sink_parser.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="the format of the folder's files",
    )
    sink_parser.add_argument("--partition-by", nargs="+", default=(), metavar="COLUMN")

    query_parser = subparsers.add_parser(
        "query",
        parents=[sink_parser],
        help="Run a named query over a folder of input tables.",
    )
    query_parser.add_argument("name", choices=sorted(catalog.queries()))
    query_parser.add_argument("data_dir")
    query_parser.set_defaults(run=_run_query)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[sink_parser],
        help="Run Spark SQL over a folder of input tables.",
    )
    sql_parser.add_argument("data_dir")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--checkpoint", help="read the inputs as streams, and keep the progress here"
    )
    sql_parser.add_argument(
        "--watermark",
        nargs="+",
        type=watermark,
        action=_StoreDictAction,
        metavar="VIEW.COLUMN=DELAY",
    )
    sql_parser.add_argument(
        "--output-mode", choices=("append", "update", "complete"), default="append"
    )
    sql_parser.add_argument("--every", type=duration, help=_EVERY_HELP)
    sql_parser.add_argument(
        "--setup",
        **_PYTHON_OBJECT_KWARGS,
        help="a function that takes the session, such as to register UDFs",
    )
    sql_parser.set_defaults(run=_run_sql)

    jobs = catalog.discover_jobs()
    table_parser = subparsers.add_parser(
        "table", parents=[sink_parser], help="Read a table that a job has written."
    )
    table_parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    table_parser.add_argument("name")
    table_parser.add_argument("output", help="the job's output location")
    table_parser.add_argument(
        "--where", default="true", help="an SQL condition on the rows"
    )
    table_parser.set_defaults(run=_read_table)

    for name, job_type in sorted(jobs.items()):
        description = inspect.getdoc(job_type)
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job_type,
        )
    return parser


def _build_sink(options: argparse.Namespace) -> Sink:
    return Sink(options.to, options.format, options.partition_by)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_sink(options).write(catalog.queries()[options.name](spark, options.data_dir))


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    register_views(
        spark,
        options.data_dir,
        streaming=bool(options.checkpoint),
        watermarks=options.watermark,
    )
    if options.setup:
        options.setup(spark)
    df = spark.sql(options.statement)
    if df.isStreaming:
        _build_sink(options).start(
            df, options.checkpoint, options.output_mode, options.every
        ).awaitTermination()
    else:
        _build_sink(options).write(df)


def _read_table(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = {
        name: table
        for name, table in catalog.discover_jobs()[options.job].tables().items()
        if type(table) is not State
    }
    if options.name not in tables:
        raise SystemExit(f"{options.job} writes the tables {', '.join(tables)}")
    _build_sink(options).write(
        tables[options.name].open(spark, options.output).read().filter(options.where)
    )


def _run_job(
    job_type: type[Job], spark: SparkSession, options: argparse.Namespace
) -> None:
    job = job_type(
        spark=spark,
        **{
            field.name: getattr(options, field.name)
            for field in _get_option_fields(job_type)
        },
    )
    if isinstance(job, StreamJob):
        job.start(options.every).awaitTermination()
    else:
        job.run()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the process's command-line arguments."""
    logging.basicConfig()
    logging.getLogger("eddyline").setLevel(logging.INFO)
    options = build_parser().parse_args(argv)
    options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
