"""Test column expressions on edge cases. The malformed strings are synthetic."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_seconds

from eddyline.functions import fields
from eddyline.functions.binary import dotted_address, read_int32, write_int32
from eddyline.functions.sampling import is_sampled
from eddyline.functions.text import ascii_words, whitespace_pieces
from eddyline.functions.time import (
    MINUTE,
    SECOND,
    SlidingWindows,
    format_time_of_day,
    format_year_month,
    utc_date,
    window_start,
)
from eddyline.plans.learning.metrics import score_level
from tests.support import at, frame, collect_rows


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Iterable,
    data_type: str,
) -> dict:
    df = frame(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_rows(df.select("value", function(col("value")))))


TEXT_CASES = {
    fields.integer: {
        "-7": -7,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "+1": None,
        "1\n": None,
    },
    fields.number: {
        "-0.5": -0.5,
        "3": 3.0,
        "1e3": None,
        "NaN": None,
        ".5": None,
        "5.": None,
        " 1": None,
        "": None,
    },
    fields.amount: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "9999999999999999.995": None,
    },
    fields.plain_time: {
        "2023-12-11 00:00:05": at(5),
        "2023-11-31 00:00:00": None,
        "2023-12-11 24:00:00": None,
    },
    fields.iso_time: {
        "2023-12-11T00:01:00Z": at(60),
        "2023-12-11T00:01:00": None,
        "2023-02-29T00:00:00Z": None,
    },
    ascii_words: {
        "It's CAFÉ_9, twice": ["it", "s", "caf", "_9", "twice"],
        "": [],
        None: None,
    },
    whitespace_pieces: {
        " a\t\tB. ": ["", "a", "", "B."],
        "": [""],
        " \t": [],
        "\N{EM SPACE}": ["\N{EM SPACE}"],
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_parsers_handle_edge_cases(spark, function):
    assert (
        evaluate(spark, function, TEXT_CASES[function], "string")
        == TEXT_CASES[function]
    )


def test_json_object_accepts_only_a_single_complete_object(spark):
    valid_lines = ['{"a": 1}', ' {"b": [1]} ', "{}"]
    invalid_lines = [
        '{"a": 1}x',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": {}',
        "null",
        "",
        None,
    ]
    invalid_lines += [
        '{"a":1}]}',
        '{"a":1}] junk }',
        '{"a":1},{}]}',
        '{"a":1}],"b":[{"a":2}',
        '{"a":1}}',
    ]
    actual = evaluate(
        spark,
        lambda line: fields.json_object(line, "a string").isNotNull(),
        valid_lines + invalid_lines,
        "string",
    )
    assert actual == {line: line in valid_lines for line in valid_lines + invalid_lines}


def test_score_level_matches_ieee_754_bit_pattern(spark):
    scores = [
        0.0,
        5e-324,
        2.0**-1022,
        1e-300,
        1.1e-300,
        0.5 - 2**-54,
        0.5,
        0.5 + 2**-53,
        0.7,
        1 - 2**-53,
        1.0,
    ]
    assert evaluate(spark, score_level, scores, "double") == {
        x: int.from_bytes(struct.pack(">d", x)) for x in scores
    }


def test_int32_round_trips_through_binary(spark):
    numbers = [0, 1, -1, 2**31 - 1, -(2**31), 0x0A00069C]
    assert evaluate(spark, write_int32, numbers, "int") == {
        n: struct.pack("<i", n) for n in numbers
    }
    assert evaluate(spark, lambda n: read_int32(write_int32(n), 0), numbers, "int") == {
        n: n for n in numbers
    }


def test_ipv4_addresses_are_formatted_as_unsigned(spark):
    addresses = {0x0A00069C: "10.0.6.156", -1: "255.255.255.255", -(2**31): "128.0.0.0"}
    assert evaluate(spark, dotted_address, addresses, "int") == addresses


def test_timestamps_are_formatted_in_utc_and_round_down_before_epoch(spark):
    def format_labels(timestamp: Column) -> Column:
        start = window_start(timestamp, 10 * MINUTE)
        return concat_ws(
            " ",
            format_year_month(timestamp),
            utc_date(timestamp),
            format_time_of_day(start),
            unix_seconds(start),
        )

    cases = {
        datetime(
            1969, 12, 31, 23, 59, 59, 999_999, UTC
        ): "196912 1969-12-31 23:50 -600",
        datetime(1970, 1, 1, tzinfo=UTC): "197001 1970-01-01 00:00 0",
    }
    assert evaluate(spark, format_labels, cases, "timestamp") == cases


def test_sliding_windows_require_positive_size():
    with pytest.raises(ValueError, match="positive"):
        SlidingWindows(0 * SECOND, SECOND)


def test_sampling_depends_only_on_key_and_seed(spark):
    def sample_ids(num_partitions: int, seed: int) -> set:
        return set(
            collect_rows(
                spark.range(2_000, numPartitions=num_partitions).filter(
                    is_sampled("id", 0.25, seed)
                )
            )
        )

    assert sample_ids(1, seed=0) == sample_ids(7, seed=0) != sample_ids(1, seed=1)
    assert len(sample_ids(1, seed=0)) == pytest.approx(500, abs=60)
