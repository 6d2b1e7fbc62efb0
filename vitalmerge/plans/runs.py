"""The recurring load's schedule: which run first saw each row.

``load_runs`` records the times the recurring job ran (its "now"); a replay repeats an earlier
time and adds nothing. A row with time ``ts`` is first seen by the earliest run at or after
``ts``; rows later than the last run were never seen.

The schedule is a small control table (one row per run), so ordering it on one task is cheap.
Matching rows to runs is an equi-join on the day, not a range join: each run's interval
``(previous run, run]`` is expanded to the days it touches, rows join on their day and the
interval bounds are checked in the join condition. Spark broadcasts the expanded schedule when
its measured size allows and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import clock_time


def run_times(load_runs: DataFrame) -> DataFrame:
    """Distinct run times (a replayed time counts once)."""
    return load_runs.where(F.col("run_at").isNotNull()).select("run_at").distinct()


def run_intervals(load_runs: DataFrame) -> DataFrame:
    """``prev_run_at, run_at`` for each run; the first run has no previous run."""
    w = Window.orderBy("run_at")
    return run_times(load_runs).withColumn("prev_run_at", F.lag("run_at").over(w))


def first_run_seeing(df: DataFrame, ts_col: str, load_runs: DataFrame, out_col: str = "observed_at") -> DataFrame:
    """Add ``out_col``: the earliest run time at or after ``ts_col``; rows after the last run and
    rows with NULL time are dropped."""
    intervals = run_intervals(load_runs)
    first = load_runs.agg(F.min("run_at")).first()[0]
    if first is None:
        return df.limit(0).withColumn(out_col, F.lit(None).cast("timestamp_ntz"))
    first_lit = clock_time(first)
    days = intervals.select(
        F.col("run_at").alias("__run_at"),
        F.col("prev_run_at").alias("__prev"),
        F.explode(F.sequence(F.to_date(F.coalesce("prev_run_at", "run_at")), F.to_date("run_at"))).alias("__day"),
    )
    rows = df.where(F.col(ts_col).isNotNull()).withColumn("__day", F.to_date(F.greatest(F.col(ts_col), first_lit)))
    cond = (
        (rows["__day"] == days["__day"])
        & (days["__prev"].isNull() | (rows[ts_col] > days["__prev"]))
        & (rows[ts_col] <= days["__run_at"])
    )
    return rows.join(days, cond, "inner").select(*df.columns, F.col("__run_at").alias(out_col))
