"""Salted and broadcast joins that preserve parallelism on skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    zeroifnull,
)

# Config key for the maximum size of a broadcast table, in bytes.
BROADCAST_BYTES_SETTING = "spark.eddyline.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 << 20
_BYTES_PER_VALUE = 16

_SALT = "_salt"
_NUM_SALTS = 4096


def _add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(_SALT, pmod(F.hash(salt_by), lit(_NUM_SALTS)))


def _join_by_salt(
    salted_df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    return salted_df.join(
        lookup_df.withColumn(_SALT, explode(_SALT)), [key, _SALT], how
    ).drop(_SALT)


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, having: Column, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row and keep the groups that satisfy ``having``.

    Rows are salted by ``salt_by`` so that a large group is spread across tasks. ``df`` is read twice.
    """
    salted_df = _add_salt(df, salt_by)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = salted_df.groupBy(key).agg(*agg_exprs, collect_set(_SALT).alias(_SALT))
    return _join_by_salt(salted_df, groups.filter(having), key, "inner")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has one row per ``key``.

    Rows are salted by ``salt_by``. Each lookup row is replicated only for the salts that occur with its key, so
    rare keys add no overhead. ``df`` is read twice.
    """
    salted_df = _add_salt(df, salt_by)
    salts_per_key = salted_df.groupBy(key).agg(collect_set(_SALT).alias(_SALT))
    return _join_by_salt(salted_df, salts_per_key.join(lookup_df, key), key, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame with a flat schema fits within the broadcast threshold."""
    lengths = (
        zeroifnull(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    size_bytes = df.agg(
        F.sum(sum(lengths, lit(_BYTES_PER_VALUE * len(df.columns)).cast("long")))
    ).first()[0]
    return (size_bytes or 0) <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a materialized table with one row per ``key``. Broadcast it if it fits, else use a salted join."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, salt_by)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join ``doc_id`` to materialized ``ids``, broadcast when small to avoid shuffling ``docs``."""
    ids = ids.toDF("listed_id")
    return docs.join(
        broadcast(ids) if fits_broadcast(ids) else ids,
        docs["doc_id"] == ids["listed_id"],
        how,
    )
