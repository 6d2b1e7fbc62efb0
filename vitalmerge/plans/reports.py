"""Metric reports over the first-seen grades and the unified quality fact.

The five published safety metrics and the seven averaged measures are declared once and every
report is one ``groupBy().agg()`` over them. Per-month rankings and peer means are computed from
small per-month aggregates joined back, never from a window that would put a whole month on one
task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import clock_time, month_start, period_start, quarter_start
from ..operators.dedup import top_per_key
from ..operators.metrics import define_metrics, mean_of, query_metrics, row_count, rows_where
from ..sources import read_load_runs
from . import model
from .history import first_seen_from_log, first_seen_grades, grade_versions
from .marts import grades_with_hospital_df, latest_hospital_rows, size_category, unified_quality_fact_df
from .resolution import load_inputs

SAFETY_METRICS = define_metrics({
    "hospitals_reported": row_count,
    "average_infection_score": mean_of("infection_score"),
    "average_hai_rate": mean_of("hospital_acquired_infection_rate"),
    "average_fall_injury_rate": mean_of("fall_injury_rate"),
    "high_data_quality_hospitals": rows_where(lambda: F.col("data_completeness_pct") >= model.COMPLETENESS_THRESHOLD),
})
FIVE = list(SAFETY_METRICS.values())

MEASURE_AVERAGES = define_metrics({
    "hospitals_reported": row_count,
    "avg_infection_score": mean_of("infection_score"),
    "avg_surgical_problems_score": mean_of("surgical_problems_score"),
    "avg_medication_safety_score": mean_of("medication_safety_score"),
    "avg_hai_rate": mean_of("hospital_acquired_infection_rate"),
    "avg_fall_injury_rate": mean_of("fall_injury_rate"),
    "avg_data_completeness_pct": mean_of("data_completeness_pct"),
})


def grades_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen grades at the recorded run times (the grades fact, not written)."""
    feed, master = load_inputs(spark, data_dir)
    return first_seen_grades(feed, master, read_load_runs(spark, data_dir))


def _grade_month() -> Column:
    return month_start(F.col("measurement_period_start"))


def safety_metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = grades_fact_rows(spark, data_dir)
    return query_metrics(fact, FIVE, time_column="measurement_period_start", grain="month", time_alias="grade_month")


def safety_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, quarter and year in one aggregation: each row is expanded to its three periods."""
    fact = grades_fact_rows(spark, data_dir)
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), period_start(F.col("measurement_period_start"), g).alias("period_start"))
        for g in ("month", "quarter", "year")
    ])
    expanded = fact.withColumn("__p", F.explode(periods)).select("__p.grain", "__p.period_start", *fact.columns)
    return query_metrics(expanded, FIVE, by=["grain", "period_start"])


def safety_metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = grades_fact_rows(spark, data_dir)
    return query_metrics(fact, FIVE, by=[F.col("state_code").alias("state")], time_column="measurement_period_start",
                         grain="month", time_alias="grade_month")


def safety_metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = grades_fact_rows(spark, data_dir)
    return query_metrics(fact, FIVE, by=["city", F.col("state_code").alias("state")])


def safety_metrics_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = grades_fact_rows(spark, data_dir)
    return query_metrics(fact, FIVE, by=["resolution_status", "match_confidence"], time_column="measurement_period_start",
                         grain="month", time_alias="grade_month")


def safety_metrics_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = grades_fact_rows(spark, data_dir)
    return query_metrics(fact, FIVE, by=["safety_grade"])


def safety_measures_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = grades_fact_rows(spark, data_dir)
    return query_metrics(fact, list(MEASURE_AVERAGES.values()), by=["hospital_id"])


def safety_measures_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = grades_fact_rows(spark, data_dir)
    return query_metrics(fact, list(MEASURE_AVERAGES.values()), by=["facility_id"])


def first_seen_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitals reported, mean infection score and high-quality count by month and resolution
    status, over the first-seen row of every record in the full delivery log."""
    feed, master = load_inputs(spark, data_dir)
    fact = first_seen_from_log(feed, master)
    metrics = [SAFETY_METRICS[m] for m in ("hospitals_reported", "average_infection_score", "high_data_quality_hospitals")]
    out = query_metrics(fact, metrics, by=["resolution_status"], time_column="measurement_period_start", grain="month",
                        time_alias="grade_month")
    return out.select("grade_month", "resolution_status", *[m.name for m in metrics])


def _may_rank(row: str, min_completeness: float) -> Column:
    """Whether a version (a struct column) is linked, graded and complete enough to rank."""
    return F.col(f"{row}.hospital_id").isNotNull() & F.col(f"{row}.safety_grade").isNotNull() & (F.col(f"{row}.data_completeness_pct") >= min_completeness)


def grade_ranks(rows: DataFrame, grade: str, rank: str) -> DataFrame:
    """``grade_month``, ``grade`` and its ``rank``: 1 + the month's rows with a higher grade (ties share a rank).

    The counts per month and grade are a small table, so no task ever sorts a whole month.
    """
    per_grade = rows.where(F.col(grade).isNotNull()).groupBy("grade_month", grade).agg(F.count(F.lit(1)).alias("n"))
    higher = F.sum("n").over(Window.partitionBy("grade_month").orderBy(F.col(grade).desc())
                             .rowsBetween(Window.unboundedPreceding, -1))
    return per_grade.withColumn(rank, (F.lit(1) + F.coalesce(higher, F.lit(0))).cast("int")).drop("n")


def _one_per_hospital(rows: DataFrame) -> DataFrame:
    """The record that stands for each hospital in a month: the first seen one."""
    return top_per_key(rows, ["hospital_id", "grade_month"], [F.col("valid_from").asc(), F.col("_surrogate_key").asc()])


def rank_hospitals(spark: SparkSession, data_dir: str, min_completeness: float = model.COMPLETENESS_THRESHOLD) -> DataFrame:
    """Rank matched, complete hospitals within each month by first-seen safety grade."""
    fact = grades_fact_rows(spark, data_dir)
    eligible = fact.where(
        F.col("hospital_id").isNotNull() & F.col("safety_grade").isNotNull() & (F.col("data_completeness_pct") >= min_completeness)
    ).withColumn("grade_month", _grade_month())
    kept = _one_per_hospital(eligible)
    return kept.join(grade_ranks(kept, "safety_grade", "grade_rank"), ["grade_month", "safety_grade"]).select(
        "grade_month", "hospital_id", "safety_grade", "grade_rank")


def published_ranking(history: DataFrame, published_at: datetime, min_completeness: float = model.COMPLETENESS_THRESHOLD) -> DataFrame:
    """The ranking that the versions first seen by ``published_at`` gave, beside the grade and rank
    that the latest version of each ranked record gives now (NULL if it could no longer be ranked
    for that hospital)."""
    version = F.struct("hospital_id", "safety_grade", "data_completeness_pct", "measurement_period_start", "valid_from")
    records = history.groupBy("_surrogate_key").agg(
        F.min_by(version, F.col("valid_from")).alias("first"), F.max_by(version, F.col("valid_from")).alias("latest"))
    still = _may_rank("latest", min_completeness) & (F.col("latest.hospital_id") == F.col("first.hospital_id"))
    ranked = records.where((F.col("first.valid_from") <= clock_time(published_at)) & _may_rank("first", min_completeness)).select(
        "_surrogate_key", "first.hospital_id", "first.valid_from",
        month_start(F.col("first.measurement_period_start")).alias("grade_month"),
        F.col("first.safety_grade").alias("published_grade"),
        F.when(still, F.col("latest.safety_grade")).alias("revised_grade"),
    )
    kept = _one_per_hospital(ranked)
    return (
        kept.join(grade_ranks(kept, "published_grade", "published_rank"), ["grade_month", "published_grade"])
        .join(grade_ranks(kept, "revised_grade", "revised_rank"), ["grade_month", "revised_grade"], "left")
        .select("grade_month", "hospital_id", "published_grade", "published_rank", "revised_grade", "revised_rank",
                (F.col("published_rank") - F.col("revised_rank")).alias("rank_change"))
    )


def ranking_as_published(spark: SparkSession, data_dir: str, published_at: datetime = datetime(2025, 9, 1)) -> DataFrame:
    """The hospital ranking as published at a past time, and how later corrections would move each hospital."""
    feed, master = load_inputs(spark, data_dir)
    return published_ranking(grade_versions(feed, master, read_load_runs(spark, data_dir)), published_at)


def benchmark_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched hospital's monthly infection score, change from its previous reported month
    and gap to that month's mean over hospitals."""
    fact = grades_fact_rows(spark, data_dir)
    values = (
        fact.where(F.col("hospital_id").isNotNull() & F.col("infection_score").isNotNull())
        .groupBy("hospital_id", _grade_month().alias("grade_month"))
        .agg(F.avg("infection_score").alias("hospital_value"))
    )
    previous = F.lag("hospital_value").over(Window.partitionBy("hospital_id").orderBy("grade_month"))
    peers = values.groupBy("grade_month").agg(F.avg("hospital_value").alias("peer_mean"))
    return (
        values.withColumn("month_change", F.col("hospital_value") - previous)
        .join(peers, "grade_month")
        .withColumn("gap_to_peers", F.col("hospital_value") - F.col("peer_mean"))
        .select("hospital_id", "grade_month", "hospital_value", "month_change", "peer_mean", "gap_to_peers")
    )


def state_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, master = load_inputs(spark, data_dir)
    fact = first_seen_grades(feed, master, read_load_runs(spark, data_dir))
    star = grades_with_hospital_df(fact, master)
    return star.groupBy(
        "hospital_state", size_category(F.col("bed_count")).alias("size_category"), _grade_month().alias("grade_month")
    ).agg(
        F.count(F.lit(1)).alias("hospitals_reported"),
        F.count_distinct("hospital_id").alias("distinct_hospitals"),
        F.avg("infection_score").alias("average_infection_score"),
        F.count_if(F.col("data_completeness_pct") >= model.COMPLETENESS_THRESHOLD).alias("high_data_quality_hospitals"),
    )


def hospital_latest_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = grades_fact_rows(spark, data_dir).where(F.col("hospital_id").isNotNull())
    latest = top_per_key(fact, ["hospital_id"], [F.col("measurement_period_start").desc(), F.col("valid_from").asc(),
                                                 F.col("_surrogate_key").asc()])
    return latest.select("hospital_id", "facility_id", "measurement_period_start", "safety_grade", "infection_score",
                         "data_completeness_pct", "resolution_status")


def hospitals_without_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master hospitals no first-seen grade links to, with their latest country and state."""
    feed, master = load_inputs(spark, data_dir)
    fact = first_seen_grades(feed, master, read_load_runs(spark, data_dir))
    linked = fact.where(F.col("hospital_id").isNotNull()).select("hospital_id")
    latest = latest_hospital_rows(master).select("hospital_id", "country_code", "state_code")
    return latest.join(linked, "hospital_id", "left_anti")


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hospital's metrics side by side by source and quarter (one pivoting aggregation)."""
    return compare_sources_df(unified_quality_fact_df(spark, data_dir))


SOURCE_COLUMNS = {model.VENDOR_SOURCE: "leapfrog_value", "INTERNAL": "internal_value", "CMS": "cms_value", "SURVEY": "survey_value"}


def compare_sources_df(unified: DataFrame) -> DataFrame:
    rows = unified.where(F.col("hospital_id").isNotNull() & F.col("metric_source").isin(list(SOURCE_COLUMNS)))
    pivot = (
        rows.groupBy("hospital_id", "metric_name", quarter_start(F.col("measurement_period_start")).alias("quarter"))
        .pivot("metric_source", list(SOURCE_COLUMNS))
        .agg(F.avg("metric_value"))
    )
    return pivot.select("hospital_id", "metric_name", "quarter", *[F.col(s).alias(c) for s, c in SOURCE_COLUMNS.items()])


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far vendor and first-party values disagree, per metric and quarter."""
    side = compare_sources_df(unified_quality_fact_df(spark, data_dir))
    own = [F.col("internal_value"), F.col("cms_value"), F.col("survey_value")]
    present = sum((c.isNotNull().cast("int") for c in own), F.lit(0))
    total = sum((F.coalesce(c, F.lit(0.0)) for c in own), F.lit(0.0))
    first_party = F.when(present > 0, total / present)
    diffs = side.select("metric_name", "quarter", (F.col("leapfrog_value") - first_party).alias("diff")).where(F.col("diff").isNotNull())
    return diffs.groupBy("metric_name", "quarter").agg(
        F.count(F.lit(1)).alias("hospitals"),
        F.avg(F.abs("diff")).alias("mean_abs_diff"),
        F.avg("diff").alias("mean_diff"),
        F.max(F.abs("diff")).alias("max_abs_diff"),
    )


def unified_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    unified = unified_quality_fact_df(spark, data_dir)
    return unified.groupBy("metric_source", "metric_name", quarter_start(F.col("measurement_period_start")).alias("quarter")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("hospital_id").alias("hospitals"),
        F.count_if(F.col("metric_value").isNull()).alias("null_values"),
        F.avg("metric_value").alias("mean_value"),
    )
