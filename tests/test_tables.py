"""Tests for versioned tables and scratch storage."""

from __future__ import annotations

from pathlib import Path

import pytest

from eddyline.job import Work
from eddyline.session import default_settings
from eddyline.sources.formats import CSV_LINES, JSON_LINES, delimited
from eddyline.sources.tables import AppendTable, CounterTable, KeyedTable, SnapshotTable
from tests.support import assert_same_rows, at, frame

SCHEMA = "key string, value bigint"


def list_subdirs(directory: Path) -> set[str]:
    return {child.name for child in directory.iterdir() if child.is_dir()}


@pytest.mark.parametrize(
    ("kind", "options", "expected"),
    [
        (AppendTable, {}, [("a", 1), (None, 2), ("b", 3), ("a", None), (None, 5)]),
        (SnapshotTable, {}, [("a", None), (None, 5)]),
        (KeyedTable, {"keys": ["key"]}, [("a", None), (None, 5), ("b", 3)]),
        (CounterTable, {"keys": ["key"]}, [("a", 1), (None, 7), ("b", 3)]),
    ],
)
def test_writes_merge_by_table_type_and_are_idempotent(
    spark, tmp_path, kind, options, expected
):
    first_batch = [("a", 1), (None, 2), ("b", 3)]
    second_batch = [("a", None), (None, 5)]
    table = kind(spark, str(tmp_path), SCHEMA, **options)
    assert_same_rows(table.read(), [])
    for version, rows in [(0, first_batch), (1, second_batch), (1, second_batch)]:
        table.write(frame(spark, rows, SCHEMA), version)

    assert_same_rows(table.read(), expected)
    assert_same_rows(table.read(before=1), first_batch)


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "if(id = 7, raise_error('planned failure'), id) AS value"
    )
    with pytest.raises(Exception, match="planned failure"):
        table.write(failing_df, 0)
    assert not table.has(0)

    table.write(frame(spark, [("a", 1)], SCHEMA), 0)
    assert_same_rows(table.read(), [("a", 1)])


def test_compaction_bounds_part_count(spark, tmp_path):
    table = CounterTable(
        spark, str(tmp_path), SCHEMA, keys=["key"], merge_every=3, versions_kept=2
    )
    for version in range(20):
        table.write(spark.sql("SELECT 'a' AS key, 1 AS value"), version)

    assert_same_rows(table.read(), [("a", 20)])
    assert_same_rows(table.read(before=19), [("a", 19)])
    assert len(table.parts()) <= 6
    assert len(list_subdirs(tmp_path)) <= 12


def test_finds_latest_committed_snapshot_among_thousands(spark, tmp_path):
    for version in range(3_000):
        (tmp_path / f"v0-{version}-abc").mkdir()
        if version < 2_999:
            (tmp_path / f"v0-{version}-abc" / "_SUCCESS").touch()
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert [part.last for part in table.parts() + table.parts(before=1_000)] == [
        2_998,
        999,
    ]
    assert table.next_version() == 2_999


def test_writer_cleans_up_only_its_own_parts(spark, tmp_path):
    df = spark.sql("SELECT 'a' AS key, 1 AS value")
    (tmp_path / "notes").mkdir()
    SnapshotTable(spark, str(tmp_path), SCHEMA).write(df)
    existing_dirs = list_subdirs(tmp_path)

    table = SnapshotTable(spark, str(tmp_path), SCHEMA, versions_kept=1)
    for _ in range(4):
        table.write(df)
    assert existing_dirs < list_subdirs(tmp_path)
    assert len(list_subdirs(tmp_path) - existing_dirs) == 2


@pytest.mark.parametrize(
    "file_format",
    [delimited("|"), CSV_LINES, JSON_LINES],
    ids=["pipes", "commas", "json"],
)
def test_edge_case_strings_round_trip_through_text_formats(
    spark, tmp_path, file_format
):
    texts = [
        None,
        "",
        " a ",
        'say "hi"',
        "a|b,c",
        "two\nlines",
        "cr\r\n",
        "back\\",
        "#note",
        "null",
        "\\N",
        "台灯 🙂",
    ]
    rows = [(text, at(0.001)) for text in [*texts, f"{chr(0)}x"]]
    schema = "text string, time timestamp"
    table = AppendTable(spark, str(tmp_path), schema, file_format=file_format)
    table.write(frame(spark, rows, schema))
    assert_same_rows(table.read(), rows)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with Work(spark) as context:
        (file_uri,) = context.keep(spark.range(3, numPartitions=1)).inputFiles()
        scratch_path = Path(file_uri.removeprefix("file://"))
        assert scratch_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert scratch_path.exists()
    assert not scratch_path.parent.exists()


def test_run_context_propagates_write_failure(spark, tmp_path):
    with pytest.raises(Exception, match="planned failure"), Work(spark) as context:
        failing_df = spark.range(1).selectExpr(
            "string(raise_error('planned failure')) AS key", "id AS value"
        )
        context.write(AppendTable(spark, str(tmp_path), SCHEMA), failing_df)


def test_default_settings_respect_explicit_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "999", unset_key: "1m"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "1m",
        )
    assert spark.conf.get(unset_key, None) is None
