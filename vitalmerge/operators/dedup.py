"""Picking one row per key.

All of these are a ``row_number`` filter over a window partitioned by the key. Spark plans a
top-1 filter as ``WindowGroupLimit``, which also runs before the shuffle, so a key with very many
rows is cut down to one row per input partition before it is moved: a hot key never lands on
one task whole. Those rows are sorted before the shuffle too, by a hash of a key of several columns first:
one number settles most comparisons, where ids that begin alike would be compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def _order(df: DataFrame, order: Sequence[Column], tie_break: bool) -> list[Column]:
    cols = list(order)
    if tie_break:
        # Deterministic choice among rows tying on the ordering: smallest values first.
        cols += [F.col(c).asc_nulls_first() for c in df.columns]
    return cols


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], tie_break: bool = True) -> DataFrame:
    """The first row of each key under ``order`` (NULL keys form one group each, like GROUP BY)."""
    hashed = [F.xxhash64(*keys)] if len(keys) > 1 else []
    w = Window.partitionBy(*hashed, *keys).orderBy(*_order(df, order, tie_break))
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str, tie_break: bool = True) -> DataFrame:
    """The row with the greatest ``ts`` per key (NULL ``ts`` sorts last)."""
    return top_per_key(df, keys, [F.col(ts).desc_nulls_last()], tie_break)


def earliest_per_key(df: DataFrame, keys: Sequence[str], ts: str, tie_break: bool = True) -> DataFrame:
    """The row with the smallest ``ts`` per key (NULL ``ts`` sorts last)."""
    return top_per_key(df, keys, [F.col(ts).asc_nulls_last()], tie_break)
