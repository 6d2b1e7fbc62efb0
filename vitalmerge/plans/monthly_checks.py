"""Source checks followed month by month, each run reading only the months since the last change.

A month is judged by what was known then: its own rows and those of earlier months. Checks of single
rows need nothing else. Whether a value repeats, or names a known hospital, also depends on the past; of
that only the month in which each key value first occurred is stored, one row for each value. A new month
is counted by value, and the counts are joined with those first months.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import month_start
from ..operators import checks as C
from ..operators.dedup import latest_per_key
from ..sources import append_table, new_run_dir, read_table
from ..sources.workspace import path_exists
from .quality import UNIQUE, row_checks, staged_sources

MONTH = "load_month"
UNDATED = date(9999, 12, 1)  # rows without a load time count as the latest month
_RESULTS = f"check_name string, {MONTH} date, rows_checked long, failures long, checked_at timestamp_ntz"
_FIRST = "key string, value string, first_month date"
HOSPITAL_IDS = "hospitals.hospital_id"
REFERENCE = "hospital_quality_metrics.hospital_id"


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_table(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _row_failures(df: DataFrame, checks: list) -> DataFrame:
    """Failures of all row checks of a table by month, in one pass."""
    counted = df.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows_checked"), *(F.count_if(c.fails).alias(f"c{i}") for i, c in enumerate(checks)))
    each = F.array(*(F.struct(F.lit(c.name).alias("check_name"), F.col(f"c{i}").alias("failures")) for i, c in enumerate(checks)))
    return counted.select(MONTH, "rows_checked", F.inline(each)).select("check_name", MONTH, "rows_checked", "failures")


def _value_counts(staged: dict[str, DataFrame], keys: Iterable[tuple[str, str]]) -> DataFrame:
    """Rows of each key value by month."""
    return _union(
        staged[m].where(F.col(c).isNotNull()).groupBy(F.lit(f"{m}.{c}").alias("key"), F.col(c).cast("string").alias("value"), MONTH)
        .agg(F.count(F.lit(1)).alias("n")) for m, c in keys)


def latest_results(spark: SparkSession, path: str) -> DataFrame:
    """The last stored result of each check in each month."""
    return latest_per_key(_stored(spark, f"{path}/results", _RESULTS), ["check_name", MONTH], "checked_at").drop("checked_at")


def first_changed_month(staged: dict[str, DataFrame], results: DataFrame) -> date:
    """The earliest month in which a source has another number of rows than when it was checked."""
    one_each = {f"unique:{table}._surrogate_key": table for table in staged}
    before = {(one_each[r.check_name], r[MONTH]): r.rows_checked for r in results.where(F.col("check_name").isin(list(one_each))).collect()}
    sizes = _union(df.groupBy(F.lit(name).alias("source"), MONTH).agg(F.count(F.lit(1)).alias("n")) for name, df in staged.items())
    now = {(r.source, r[MONTH]): r.n for r in sizes.where(F.col(MONTH) < F.lit(UNDATED)).collect()}
    return min((month for _, month in dict(before.items() ^ now.items())), default=UNDATED)


def check_new_months(staged: dict[str, DataFrame], path: str) -> DataFrame:
    """Check the staged sources from the first month that changed, and return the results of all months.

    ``path`` keeps results and first months. A month still being loaded is checked again by the next run, and
    so are the months after one that late rows reached, as these may repeat there. First months are stored
    before results, and the smallest counts, so a run repeated after a stop gives the same results. Rows
    without a load time are judged anew by every run.
    """
    spark = next(iter(staged.values())).sparkSession
    results, first = latest_results(spark, path), f"{path}/first_months"
    month = F.coalesce(month_start(F.col("created_at")), F.lit(UNDATED))
    staged = {name: df.withColumn(MONTH, month) for name, df in staged.items()}
    begin = F.lit(first_changed_month(staged, results))
    new = {name: df.where(F.col("created_at").isNull() | (F.col("created_at") >= begin)) for name, df in staged.items()}

    counts = _value_counts(new, UNIQUE).checkpoint()
    dated = counts.where(F.col(MONTH) < F.lit(UNDATED)).groupBy("key", "value").agg(F.min(MONTH).alias("first_month"))
    append_table(dated, first)
    known = _stored(spark, first, _FIRST).groupBy("key", "value").agg(F.min("first_month").alias("first_month"))
    repeats = counts.join(known, ["key", "value"], "left").where((F.col("n") > 1) | (F.col("first_month") < F.col(MONTH)))
    references = _value_counts(new, [tuple(REFERENCE.split("."))])
    undated = counts.where((F.col("key") == HOSPITAL_IDS) & (F.col(MONTH) == F.lit(UNDATED))).select("value", F.col(MONTH).alias("first_month"))
    hospitals = known.where(F.col("key") == HOSPITAL_IDS).select("value", "first_month").union(undated).groupBy("value").agg(F.min("first_month").alias("first_month"))
    orphans = references.join(hospitals, "value", "left").where(F.col("first_month").isNull() | (F.col("first_month") > F.col(MONTH)))

    kinds = {f"unique:{m}.{c}": m for m, c in UNIQUE} | {f"relationship:{REFERENCE}": "hospital_quality_metrics"}
    failed = repeats.select(F.concat(F.lit("unique:"), "key").alias("check_name"), MONTH, "n").union(
        orphans.select(F.lit(f"relationship:{REFERENCE}"), MONTH, "n")).groupBy("check_name", MONTH).agg(F.sum("n").alias("failures"))
    sizes = {name: df.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows_checked")) for name, df in new.items()}
    checked = _union(sizes[m].select(F.lit(name).alias("check_name"), MONTH, "rows_checked") for name, m in kinds.items())
    keyed = checked.join(failed, ["check_name", MONTH], "left").select("check_name", MONTH, "rows_checked", F.coalesce("failures", F.lit(0)).alias("failures"))
    by_row = (_row_failures(df, checks) for name, (df, checks) in row_checks(new, None).items() if name in new)
    found = _union([keyed, *by_row]).checkpoint()
    append_table(found.where(F.col(MONTH) < F.lit(UNDATED)).withColumn("checked_at", F.localtimestamp()), f"{path}/results")
    return latest_results(spark, path).unionByName(found.where(F.col(MONTH) == F.lit(UNDATED)))


def source_checks_by_month(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every check of the three sources in every load month: rows checked, failures and a status.

    ``path`` keeps results and first months between runs; without it all months are checked.
    """
    found = check_new_months(staged_sources(spark, data_dir), path or new_run_dir(spark, "source_checks"))
    return found.withColumn(MONTH, F.nullif(MONTH, F.lit(UNDATED))).withColumn("status", C.status_of(F.col("failures")))
