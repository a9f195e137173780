"""Lookup and temporal joins, implemented as equi-joins or scans to avoid comparing all pairs of rows within a key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from eddyline.functions.time import format_interval, pane_number
from eddyline.operators.scan import latest, scan

_MAX_TIME_BUCKETS = 256
_MAX_BROADCAST_BYTES = 32 << 20
_PERIOD_SALTS = 64

VALID_AT_ARRIVAL = (
    "arrived_at >= valid_from AND (valid_to IS NULL OR arrived_at < valid_to)"
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, with ``lookup_df``, which has few rows per key.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits skewed partitions. It cannot
    split them if one side is still partitioned by an aggregation on the join keys, so the lookup table is rebalanced.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def filter_unseen(df: DataFrame, seen_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``seen_df``. Expects one row per key in ``df``.

    An anti-join cannot broadcast its left side, so it would shuffle all of ``seen_df`` for a handful of new rows.
    Instead, ``seen_df`` is first filtered by a semi-join with the incoming keys, which Spark can broadcast.
    """
    return df.join(seen_df.join(df.select(key), key, "left_semi"), key, "left_anti")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Inner-join two sides that may be skewed on the same key, in tiles of about ``tile_rows`` by ``tile_rows`` rows.

    Each row is hashed into one chunk on its own side and replicated for each chunk on the other side. Keys with fewer
    rows form a single tile and are not replicated. Both sides are read twice.
    """
    all_keys_df = left.selectExpr(*keys, "true AS _is_left").union(
        right.selectExpr(*keys, "false")
    )
    chunk_counts_df = all_keys_df.groupBy(*keys).agg(
        expr(f"ceil(count_if(_is_left) / {tile_rows}) AS _lefts"),
        expr(f"ceil(count_if(NOT _is_left) / {tile_rows}) AS _rights"),
    )

    def assign_tiles(df: DataFrame, chunk_col: str, other_chunk_col: str) -> DataFrame:
        return lookup_join(
            df, chunk_counts_df.filter("_lefts * _rights > 1"), keys, "left"
        ).selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({chunk_col}s, 1)) AS {chunk_col}",
            f"explode(sequence(0, coalesce({other_chunk_col}s, 1) - 1)) AS {other_chunk_col}",
        )

    tile_keys = ["_left", "_right"]
    return (
        assign_tiles(left, *tile_keys)
        .join(assign_tiles(right, *reversed(tile_keys)), [*keys, *tile_keys])
        .drop(*tile_keys)
    )


def interval_join(
    earlier_df: DataFrame,
    later_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    within: timedelta,
) -> DataFrame:
    """Join on ``keys`` where ``end_col`` of ``later_df`` is between ``start_col`` and ``start_col + within`` inclusive.

    The join key includes a time bucket of length ``within``, which spreads a hot key across many tasks. Both
    sides may be streaming DataFrames.
    """
    bucket = pane_number(start_col, within)
    bucketed_df = earlier_df.withColumn("_bucket", explode(array(bucket, bucket + 1)))
    joined_df = bucketed_df.join(
        later_df.withColumn("_bucket", pane_number(end_col, within)), [*keys, "_bucket"]
    )
    return joined_df.filter(
        f"{end_col} >= {start_col} AND {end_col} <= {start_col} + INTERVAL {format_interval(within)}"
    ).drop("_bucket")


def as_of_join(
    df: DataFrame, updates_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``value_cols`` from the key's latest update that arrived at or before each row, or nulls if there is none.

    An update with a null ``arrived_at`` is treated as older than all others. Null keys never match an update.
    """
    keyed_updates_df = updates_df.dropna(subset=list(keys)).selectExpr(
        *keys,
        "arrived_at",
        "msg_id",
        "0 AS _is_row",
        f"struct({', '.join(value_cols)}) AS _update",
    )
    combined_df = df.selectExpr("*", "1 AS _is_row").unionByName(
        keyed_updates_df, allowMissingColumns=True
    )
    filled_df = scan(
        combined_df,
        keys,
        ["arrived_at", "_is_row", "msg_id"],
        _current=latest("_update"),
    )
    return filled_df.filter("_is_row = 1").select(*df.columns, "_current.*")


class ValidityPeriods:
    """Rows that are each valid from ``valid_from`` until ``valid_to``, which is null for an open-ended period.

    Periods are replicated across time buckets, which turns a range join into an equi-join. The bucket count is chosen
    to keep their estimated size within ``max_bytes``, and they are broadcast. Only if they are too large even without
    bucketing are both sides of the join shuffled. The key is then salted, since all recent rows share the last bucket.
    """

    def __init__(self, df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES):
        self.rows = df
        sizes_df = df.coalesce(1).selectExpr(
            "double(octet_length(to_json(struct(*)))) AS bytes",
            "unix_micros(valid_from) AS opened",
            "unix_micros(valid_to) AS ended",
        )
        num_periods, min_time, max_time, total_bytes, open_bytes, byte_micros = (
            value or 0
            for value in sizes_df.selectExpr(
                "count(*)",
                "min(opened)",
                "max(coalesce(ended, opened))",
                "sum(bytes)",
                "sum(bytes) FILTER (WHERE ended IS NULL)",
                "sum(bytes * (ended - opened))",
            ).first()
        )
        # A period is replicated to every bucket it fully covers, plus at most two that it partially overlaps.
        bytes_per_bucket = 1 + open_bytes + byte_micros / (max_time - min_time + 1)
        available_bytes = max_bytes - 2 * total_bytes
        self._salts = 1 if available_bytes >= bytes_per_bucket else _PERIOD_SALTS
        max_buckets = (
            available_bytes // bytes_per_bucket if self._salts == 1 else num_periods
        )
        self._origin = min_time
        self._last_bucket = int(
            max(1, min(num_periods, max_buckets, _MAX_TIME_BUCKETS))
        )
        self._width = (max_time - min_time) // self._last_bucket + 1
        start_bucket, end_bucket = (
            f"{self._bucket(time_col)} * {self._salts}"
            for time_col in ("valid_from", "valid_to")
        )
        bucketed_df = df.selectExpr(
            "*",
            f"explode(sequence({start_bucket}, {end_bucket} + {self._salts - 1})) AS _bucket",
        )
        self._spread = bucketed_df.hint("broadcast" if self._salts == 1 else "merge")

    def join(
        self, df: DataFrame, keys: Sequence[str] = (), condition: str = VALID_AT_ARRIVAL
    ) -> DataFrame:
        """Join each row on ``keys`` to every period that was valid when the row arrived.

        Override ``condition`` to change how ties at the start and end of a period are handled.
        """
        bucket_expr = f"{self._bucket('arrived_at')} * {self._salts} + pmod(hash(msg_id), {self._salts})"
        joined_df = df.selectExpr("*", f"{bucket_expr} AS _bucket").join(
            self._spread, ["_bucket", *keys]
        )
        return joined_df.filter(condition).drop("_bucket", "valid_from", "valid_to")

    def _bucket(self, time_col: str) -> str:
        return f"least((unix_micros({time_col}) - {self._origin}) div {self._width}, {self._last_bucket})"


def to_validity_periods(messages_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert a changelog into validity periods: each message is valid until the next one with the same key."""
    periods_df = scan(
        messages_df, keys, reverse=True, valid_to=latest("arrived_at").before()
    )
    return periods_df.withColumnRenamed("arrived_at", "valid_from").drop("msg_id")
