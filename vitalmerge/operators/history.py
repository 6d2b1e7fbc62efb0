"""Type-2 (versioned) history.

A history table is append-only: one row per version, stamped with ``version_at`` and
``valid_from`` (the run time that saw it). ``valid_to`` is not stored; it is the next version's
``valid_from`` and is derived on read with ``lead``, so recording a change never rewrites a file
and replaying a run appends nothing.

Two ways to build one:

* :func:`snapshot` – the recurring run: compare the current input with the open versions and
  return the rows to append (new keys and changed rows).
* :func:`versions_from_observations` – one pass over a log of observations (the current row of a
  key at each time it was observed), giving exactly what repeated snapshots would have stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import clock_time

VERSION_AT = "version_at"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
HISTORY_COLUMNS = (VERSION_AT, VALID_FROM, VALID_TO)


def _any_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    return reduce(lambda a, b: a | b, [~l.eqNullSafe(r) for l, r in zip(left, right)], F.lit(False))


def with_validity(history: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Add ``valid_to``: the ``valid_from`` of the key's next version, NULL while open."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(VALID_FROM))
    return history.withColumn(VALID_TO, F.lead(VALID_FROM).over(w))


def versions_from_observations(
    observations: DataFrame,
    key: str,
    observed_at: str,
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """One-pass type-2 history from observations.

    ``observations`` holds at most one row per (key, ``observed_at``): the key's current row at
    that time. A version opens at a key's first observation and whenever any ``compare`` column
    (default: every column but the time) differs from the previous observation, NULL equal to
    NULL. Output: the opening rows with ``version_at = valid_from = observed_at`` and
    ``valid_to`` = the next version's ``valid_from``. A NULL key, or a key given twice at one time,
    stops the job that reads the result.
    """
    compare = [c for c in (compare or observations.columns) if c not in (observed_at,)]
    w = Window.partitionBy(key).orderBy(F.col(observed_at))
    previous = [F.lag(c).over(w) for c in compare]
    opens = F.row_number().over(w) == 1
    changed = _any_differs([F.col(c) for c in compare], previous)
    refused = F.col(key).isNull() | F.lag(observed_at).over(w).eqNullSafe(F.col(observed_at))
    refusal = F.raise_error(F.concat(F.lit(f"NULL or repeated {key} at "), F.col(observed_at).cast("string"))).cast("boolean")
    versions = (
        observations.withColumn("__opens", F.when(refused, refusal).otherwise(opens | changed))
        .where("__opens")
        .drop("__opens")
        .withColumn(VERSION_AT, F.col(observed_at))
        .withColumn(VALID_FROM, F.col(observed_at))
    )
    if observed_at not in compare and observed_at not in (VERSION_AT, VALID_FROM):
        versions = versions.drop(observed_at)
    return with_validity(versions, key)


def open_versions(history: DataFrame, key: str) -> DataFrame:
    """The open (latest) version of every key of a stored history."""
    w = Window.partitionBy(key).orderBy(F.col(VALID_FROM).desc())
    return history.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def check_snapshot_input(current: DataFrame, key: str) -> None:
    """Refuse an input with a NULL key or a key given twice (one action, bounded result)."""
    bad = (
        current.groupBy(key)
        .count()
        .where(F.col(key).isNull() | (F.col("count") > 1))
        .limit(5)
        .collect()
    )
    if bad:
        raise ValueError(f"snapshot input has NULL or repeated {key}: {[tuple(r) for r in bad]}")


def snapshot(
    history: DataFrame | None,
    current: DataFrame,
    key: str,
    run_ts,
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Rows a run at ``run_ts`` appends to ``history``: new keys, and keys whose current row
    differs from the open version in any ``compare`` column (default all), NULL equal to NULL.
    Keys absent from ``current`` stay open. A ``run_ts`` already recorded appends nothing.
    """
    stamp = clock_time(run_ts)
    compare = list(compare or current.columns)
    stamped = lambda df: df.withColumn(VERSION_AT, stamp).withColumn(VALID_FROM, stamp)
    if history is None:
        return stamped(current)
    stored = history.drop(VALID_TO) if VALID_TO in history.columns else history
    already = stored.where(F.col(VALID_FROM) >= stamp).limit(1).count() > 0
    if already:
        return stamped(current.limit(0))
    open_rows = open_versions(stored, key).select(*compare)
    same = [current[c].eqNullSafe(open_rows[c]) for c in compare]
    return stamped(current.join(open_rows, same, "left_anti"))


def as_of(history: DataFrame, ts) -> DataFrame:
    """The versions valid at ``ts``: ``valid_from <= ts`` and (``valid_to`` NULL or ``> ts``)."""
    at = clock_time(ts)
    return history.where((F.col(VALID_FROM) <= at) & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) > at)))


def first_seen(history: DataFrame, key: str) -> DataFrame:
    """The earliest version of each key (with its ``valid_to``): a republished value never
    replaces the published one."""
    w = Window.partitionBy(key).orderBy(F.col(VALID_FROM).asc_nulls_last())
    return history.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")
