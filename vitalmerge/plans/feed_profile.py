"""Profiles of the raw vendor feed and first-party metrics: batches, lateness, repeats,
identifier changes, restatements and cheap approximate statistics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import clock_time, month_start, seconds_between
from ..operators.dedup import latest_per_key
from ..sources import read_quality_metrics, read_safety_grades
from . import model

RAW_MEASURES = ["safety_grade", *model.MEASURES[1:]]


def profile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and null rates per monthly load batch, with the change from the previous batch.

    The per-month aggregate has one row per month, so the ``lag`` over it runs on one small
    partition.
    """
    feed = read_safety_grades(spark, data_dir).where(F.col("loaded_at").isNotNull())
    per_month = feed.groupBy(month_start(F.col("loaded_at")).alias("batch_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(F.col("cms_provider_number").isNull().cast("double")).alias("null_ccn_rate"),
        F.avg(F.col("infection_score").isNull().cast("double")).alias("null_infection_rate"),
        F.avg(F.col("data_completeness_pct").isNull().cast("double")).alias("null_completeness_rate"),
    )
    previous = F.lag("row_count").over(Window.orderBy("batch_month"))
    return per_month.withColumn("row_change", F.col("row_count") - previous)


def _month_index(col):
    return F.year(col) * 12 + F.month(col)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late deliveries arrive after the month they describe, per grade month."""
    feed = read_safety_grades(spark, data_dir).where(F.col("loaded_at").isNotNull())
    gap = _month_index(F.col("loaded_at")) - _month_index(F.col("grade_date"))
    lag_days = F.floor(seconds_between(F.col("loaded_at"), F.col("grade_date")) / 86400)
    return feed.groupBy(month_start(F.col("grade_date")).alias("grade_month")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(gap > model.LOOKBACK_MONTHS).alias("beyond_lookback"),
        F.count_if(F.col("loaded_at") < clock_time(model.LOAD_BEGIN)).alias("before_begin"),
        F.max(lag_days).cast("long").alias("max_lag_days"),
    )


def approx_distinct_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct facilities and provider ids per grade month (HyperLogLog++)."""
    feed = read_safety_grades(spark, data_dir)
    return feed.groupBy(month_start(F.col("grade_date")).alias("grade_month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("facility_id", rsd).cast("double").alias("est_facilities"),
        F.approx_count_distinct("cms_provider_number", rsd).cast("double").alias("est_ccns"),
    )


def approx_infection_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of infection scores per state (mergeable sketch)."""
    feed = read_safety_grades(spark, data_dir).where(F.col("infection_score").isNotNull())
    q = F.percentile_approx("infection_score", [0.5, 0.9], accuracy)
    return feed.groupBy("state").agg(F.count(F.lit(1)).alias("scored_rows"), q.alias("q")).select(
        "state", "scored_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def flag_completeness(spark: SparkSession, data_dir: str, threshold: float = model.COMPLETENESS_THRESHOLD) -> DataFrame:
    feed = read_safety_grades(spark, data_dir)
    pct = F.col("data_completeness_pct")
    flag = F.when(pct.isNull(), "UNKNOWN").when(pct >= threshold, "COMPLETE").otherwise("INCOMPLETE")
    return feed.select("facility_id", "cms_provider_number", "grade_date", "loaded_at", "data_completeness_pct",
                       flag.alias("data_completeness_flag"))


def facility_ccn_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities delivered under more than one provider id (NULL counted as a value)."""
    pairs = read_safety_grades(spark, data_dir).select("facility_id", "cms_provider_number", "grade_date").distinct()
    per_facility = pairs.select("facility_id", "cms_provider_number").distinct().groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("ccn_count"),
        F.sort_array(F.collect_list("cms_provider_number")).alias("ccn_values"),
        F.max(F.col("cms_provider_number").isNull()).alias("has_null_ccn"),
    )
    split = (
        pairs.groupBy("facility_id", "grade_date").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("facility_id").agg(F.count_if(F.col("n") >= 2).alias("split_periods"))
    )
    return per_facility.where("ccn_count >= 2").join(split, "facility_id").select(
        "facility_id", "ccn_count", "ccn_values", "has_null_ccn", "split_periods")


def republished_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later deliveries of a record that changed a measure against its first delivery."""
    feed = read_safety_grades(spark, data_dir).where(F.col("loaded_at").isNotNull()).dropDuplicates()
    ordered = Window.partitionBy(*model.RAW_FEED_KEY).orderBy(
        F.col("loaded_at").asc(), *[F.col(c).asc_nulls_first() for c in feed.columns])
    first = F.first(F.struct(F.col("loaded_at").alias("loaded_at"), *RAW_MEASURES)).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    with_first = feed.withColumn("__first", first).where(F.col("loaded_at") > F.col("__first.loaded_at"))
    changed = F.array(*[F.when(~F.col(m).eqNullSafe(F.col(f"__first.{m}")), F.lit(m)) for m in RAW_MEASURES])
    return (
        with_first.select(*model.RAW_FEED_KEY, F.col("__first.loaded_at").alias("first_loaded_at"), "loaded_at",
                          F.filter(changed, lambda x: x.isNotNull()).alias("changed_measures"))
        .where(F.size("changed_measures") > 0)
    )


def feed_as_of(spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 9, 1)) -> DataFrame:
    """The feed as it stood at ``at``: latest delivery per record loaded by then."""
    feed = read_safety_grades(spark, data_dir)
    loaded = feed.where(F.col("loaded_at").isNotNull() & (F.col("loaded_at") <= clock_time(at)))
    return latest_per_key(loaded, model.RAW_FEED_KEY, "loaded_at").select(*feed.columns)


def current_first_party_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest restatement of each first-party metric id, with the number of restatements."""
    metrics = read_quality_metrics(spark, data_dir)
    latest = latest_per_key(metrics, ["metric_id"], "created_at")
    restated = metrics.groupBy("metric_id").agg((F.count_distinct("created_at") - 1).alias("restatements"))
    return latest.join(restated, "metric_id").select(*metrics.columns, "restatements")
