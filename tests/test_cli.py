"""Test the command-line interface."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf, udtf

from eddyline.cli import build_parser, main
from eddyline.plans import catalog
from eddyline.sources.inputs import RATINGS, RAW_LINES, USER_BEHAVIOR
from tests.support import make_messages, at, write_input_file


def register_functions(spark: SparkSession) -> None:
    """Register a scalar UDF, an aggregate UDF and a UDTF, as a user's ``--setup`` hook would."""

    def double_values(values: pd.Series) -> pd.Series:
        return values * 2

    def compute_range(values: pd.Series) -> int:
        return values.max() - values.min()

    class ExplodeLetters:
        def eval(self, word: str):
            yield from zip(word)

    spark.udf.register("doubled", pandas_udf(double_values, "bigint"))
    spark.udf.register("spread_of", pandas_udf(compute_range, "bigint"))
    spark.udtf.register("letters", udtf(ExplodeLetters, returnType="letter string"))


def read_sorted_lines(folder: Path, pattern: str) -> list[str]:
    return sorted(
        line for file in folder.glob(pattern) for line in file.read_text().splitlines()
    )


def test_every_job_has_a_subcommand_with_help(capsys):
    parser = build_parser()
    for name in catalog.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in catalog.queries() if f"`{name}`" not in query_docs] == []


def test_job_accepts_options_and_output_table_is_readable(spark, tmp_path, capsys):
    source_path = write_input_file(
        tmp_path,
        RAW_LINES,
        make_messages(("word_events", f"ebb,{n},0") for n in (1, 2, 4, 8)),
    )
    path_args = [
        "--source",
        source_path,
        "--output",
        str(tmp_path / "out"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    main(["word-count-windows", *path_args, "--size", "3", "--slide", "2"])
    main(
        [
            "table",
            "word-count-windows",
            "sums",
            str(tmp_path / "out"),
            "--to",
            str(tmp_path / "copy"),
            "--format=csv",
        ]
    )
    assert read_sorted_lines(tmp_path, "copy/*.csv") == ["ebb,2,3", "ebb,4,14"]

    with pytest.raises(SystemExit, match="rejected, sums"):
        main(["table", "word-count-windows", "recent", str(tmp_path / "out")])


@pytest.mark.parametrize("sink", ["console", "discard"])
def test_sql_supports_non_file_sinks(spark, tmp_path, sink):
    write_input_file(tmp_path, RATINGS, make_messages([(1, 2, Decimal(3), 4)]))
    main(["sql", str(tmp_path), "SELECT * FROM ratings", "--to", sink])
    main(
        [
            "sql",
            str(tmp_path),
            "SELECT * FROM ratings",
            "--to",
            sink,
            "--checkpoint",
            str(tmp_path / "checkpoint"),
        ]
    )
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()


def test_sql_queries_decoded_feed_with_udfs(spark, tmp_path):
    write_input_file(
        tmp_path,
        RAW_LINES,
        make_messages(
            ("word_events", line) for line in ("ab,1,0", "b,4,0", "b,many,0")
        ),
    )
    statement = "SELECT letter, spread_of(doubled(frequency)) FROM word_events, LATERAL letters(word) GROUP BY letter"
    setup_hook = f"{__name__}:register_functions"
    main(
        [
            "sql",
            str(tmp_path),
            statement,
            "--setup",
            setup_hook,
            "--to",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    assert read_sorted_lines(tmp_path, "out/*.csv") == ["a,0", "b,6"]


def test_streaming_sql_writes_each_closed_window_once_to_its_partition(spark, tmp_path):
    statement = "SELECT behavior, count(*) FROM user_behavior GROUP BY behavior, window(ts, '1 minute')"
    command = [
        "sql",
        str(tmp_path),
        statement,
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    command += ["--watermark", "user_behavior.ts=5s", "--to", str(tmp_path / "out")]
    command += ["--format", "csv", "--partition-by", "behavior"]
    for batch in ([("pv", 1), ("buy", 2), ("pv", 61)], [("pv", 3), ("pv", 70)]):
        write_input_file(
            tmp_path,
            USER_BEHAVIOR,
            make_messages(
                (1, 1, 1, behavior, at(second)) for behavior, second in batch
            ),
        )
        main(command)

    assert read_sorted_lines(tmp_path, "out/behavior=pv/*.csv") == ["2"]
    assert read_sorted_lines(tmp_path, "out/behavior=buy/*.csv") == ["1"]
