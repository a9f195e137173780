"""Select the top-k rows per group. Each task applies the limit locally before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eddyline.operators.slicing import over
from eddyline.sources.inputs import ARRIVAL_ORDER_COLUMNS


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    k: int,
    first_place: int = 1,
) -> DataFrame:
    """Return the top ``k`` rows per key by the SQL sort expressions in ``order_by``, with their rank as ``place``."""
    ranked_df = df.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS _rank"
    ).filter(f"_rank <= {k}")
    return ranked_df.selectExpr(*df.columns, f"_rank + {first_place - 1} AS place")


def get_first_arrivals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first row for each key in arrival order."""
    return top_k(df, keys, ARRIVAL_ORDER_COLUMNS, 1).drop("place")


def get_last_arrivals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the last row for each key in arrival order."""
    return top_k(df, keys, [f"{name} DESC" for name in ARRIVAL_ORDER_COLUMNS], 1).drop(
        "place"
    )
