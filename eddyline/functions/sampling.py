"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_FRACTION_BITS = 53


def is_sampled(key: Column | str, share: float, seed: int = 0) -> Column:
    """Return a predicate that selects approximately ``share`` of the rows, based only on ``key`` and ``seed``.

    Unlike ``randomSplit``, the result is unaffected by partitioning, row order or task retries.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must be between 0 and 1")
    return shiftrightunsigned(xxhash64(key, lit(seed)), 64 - _FRACTION_BITS) < int(
        share * 2**_FRACTION_BITS
    )
