"""Data checks on the staged sources and the resolved feed, their report and failing rows.

Every check warns and never stops a run. Row checks of one table run in one pass (one ``agg``
of ``count_if`` per table); uniqueness checks are one aggregation per checked column and the
relationship check one anti join.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import is_decimal_text
from ..operators import checks as C
from ..sources import (
    new_run_dir,
    read_hospitals,
    read_load_runs,
    read_quality_metrics,
    read_safety_grades,
    read_table,
    register_partitioned_table,
    replace_partitions,
    write_table,
)
from . import model
from .history import first_seen_grades
from .marts import hospital_dimension_df, unified_fact_df
from .matching import resolved_current_feed
from .resolution import load_inputs
from .staging import staged_hospitals, staged_quality_metrics, staged_safety_grades
from .vendor_metrics import vendor_long_rows

# Not-null checks declared on the staged sources, by staged column name.
NOT_NULL = {
    "hospitals": ["_surrogate_key", "hospital_id", "cms_provider_id", "hospital_name", "created_at"],
    "hospital_quality_metrics": ["_surrogate_key", "metric_id", "hospital_id", "metric_source", "metric_category",
                                 "metric_name", "metric_value", "created_at"],
    "hospital_safety_grades": ["_surrogate_key", "facility_id", "state_code", "data_completeness_pct", "created_at",
                               "measurement_period_start"],
}
# Uniqueness checks declared on the staged sources.
UNIQUE = [
    ("hospitals", "_surrogate_key"),
    ("hospitals", "hospital_id"),
    ("hospital_quality_metrics", "_surrogate_key"),
    ("hospital_safety_grades", "_surrogate_key"),
]


def staged_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "hospitals": staged_hospitals(read_hospitals(spark, data_dir)),
        "hospital_quality_metrics": staged_quality_metrics(read_quality_metrics(spark, data_dir)),
        "hospital_safety_grades": staged_safety_grades(read_safety_grades(spark, data_dir)),
    }


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_checks(staged: dict[str, DataFrame], resolved: DataFrame) -> dict[str, tuple[DataFrame, list]]:
    """Row-by-row checks grouped by the table they scan."""
    per_table = {model_name: (df, [C.not_null(c, model_name) for c in NOT_NULL[model_name]]) for model_name, df in staged.items()}
    per_table["hospitals"][1].append(C.at_least("bed_count", 0, "hospitals"))
    per_table["hospital_quality_metrics"][1].append(
        C.accepted_values("data_quality_flag", model.QUALITY_FLAGS, "hospital_quality_metrics"))
    per_table["resolved_feed"] = (resolved, [
        C.accepted_values("resolution_status", model.RESOLUTION_STATUSES, "resolved_feed"),
        C.accepted_values("match_method", model.MATCH_METHODS, "resolved_feed"),
    ])
    return per_table


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row counts of the not-null checks on the three staged sources."""
    staged = staged_sources(spark, data_dir)
    frames = []
    for model_name, df in staged.items():
        counts = C.count_failures(df, [C.not_null(c, model_name) for c in NOT_NULL[model_name]])
        frames.append(counts.select(F.lit(model_name).alias("model"), "column_name", "failures", "status"))
    return _union(frames)


def unique_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated value of each uniqueness check, with its count."""
    staged = staged_sources(spark, data_dir)
    return _union([
        C.repeated_values(staged[m], col).select(F.lit(m).alias("model"), F.lit(col).alias("column_name"), "repeated_value", "occurrences")
        for m, col in UNIQUE
    ])


def accepted_values_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value outside its accepted list, with the rows holding it."""
    staged = staged_sources(spark, data_dir)
    resolved = resolved_current_feed(spark, data_dir)
    parts = [
        ("hospital_quality_metrics", staged["hospital_quality_metrics"], "data_quality_flag", model.QUALITY_FLAGS),
        ("resolved_feed", resolved, "resolution_status", model.RESOLUTION_STATUSES),
        ("resolved_feed", resolved, "match_method", model.MATCH_METHODS),
    ]
    return _union([
        C.value_counts_outside(df, col, values).select(F.lit(m).alias("model"), F.lit(col).alias("column_name"), "failing_value", "failures")
        for m, df, col, values in parts
    ])


def orphan_hospital_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital ids of first-party metrics that the master does not know, with their row counts."""
    metrics, hospitals = read_quality_metrics(spark, data_dir), read_hospitals(spark, data_dir)
    return C.orphans(metrics, "hospital_id", hospitals).groupBy("hospital_id").agg(F.count(F.lit(1)).alias("metric_rows"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data check with its failing-row count and a warn or pass status."""
    return source_check_report(staged_sources(spark, data_dir), resolved_current_feed(spark, data_dir))


def source_check_report(staged: dict[str, DataFrame], resolved: DataFrame) -> DataFrame:
    """The check report of given staged sources and their resolved feed."""
    frames = [C.count_failures(df, checks).select("check_name", "failures") for df, checks in row_checks(staged, resolved).values()]
    for m, col in UNIQUE:
        repeated = C.repeated_values(staged[m], col).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("failures"))
        frames.append(repeated.select(F.lit(f"unique:{m}.{col}").alias("check_name"), "failures"))
    orphan_rows = C.orphans(staged["hospital_quality_metrics"], "hospital_id", staged["hospitals"]).agg(F.count(F.lit(1)).alias("failures"))
    frames.append(orphan_rows.select(F.lit("relationship:hospital_quality_metrics.hospital_id").alias("check_name"), "failures"))
    return _union(frames).withColumn("status", C.status_of(F.col("failures")))


def _repeated_rows(model_name: str, df: DataFrame, col: str) -> DataFrame:
    """Rows whose value of ``col`` repeats, as failing rows."""
    repeated = C.repeated_values(df, col).select(F.col("repeated_value").alias("__v"))
    rows = df.join(repeated, df[col].cast("string") == repeated["__v"], "left_semi")
    return rows.select(F.lit(f"unique:{model_name}.{col}").alias("check_name"), F.col("_surrogate_key").alias("row_key"),
                       F.col(col).cast("string").alias("failed_value"))


def _orphan_rows(model_name: str, df: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Rows whose hospital the master does not know, as failing rows."""
    return C.orphans(df, "hospital_id", hospitals).select(
        F.lit(f"relationship:{model_name}.hospital_id").alias("check_name"), F.col("_surrogate_key").alias("row_key"),
        F.col("hospital_id").alias("failed_value"))


def check_failure_rows(staged: dict[str, DataFrame], resolved: DataFrame) -> DataFrame:
    """Failing rows of every check: ``check_name, row_key, failed_value``."""
    frames = [C.failing_rows(df, checks, F.col("_surrogate_key")) for df, checks in row_checks(staged, resolved).values()]
    frames += [_repeated_rows(m, staged[m], col) for m, col in UNIQUE]
    frames.append(_orphan_rows("hospital_quality_metrics", staged["hospital_quality_metrics"], staged["hospitals"]))
    return _union(frames)


def all_check_names(staged: dict[str, DataFrame], resolved: DataFrame) -> list[str]:
    names = [c.name for _, checks in row_checks(staged, resolved).values() for c in checks]
    names += [f"unique:{m}.{col}" for m, col in UNIQUE]
    names.append("relationship:hospital_quality_metrics.hospital_id")
    return names


def store_failures(spark: SparkSession, staged, resolved, table: str, path: str) -> DataFrame:
    """Write failing rows to a table partitioned by check; each run replaces every check's
    partition (a check that now passes is emptied)."""
    return _store_rows(spark, check_failure_rows(staged, resolved), all_check_names(staged, resolved), table, path)


def _store_rows(spark: SparkSession, rows: DataFrame, names: list[str], table: str, path: str) -> DataFrame:
    register_partitioned_table(rows.select("row_key", "failed_value", "check_name"), table, path, "check_name")
    replace_partitions(rows, table, "check_name", names)
    return spark.table(table).select("check_name", "row_key", "failed_value")


def store_check_failures(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Save the failing rows of every check in ``table``, replacing those of its last run; without a name, in a new table."""
    staged = staged_sources(spark, data_dir)
    resolved = resolved_current_feed(spark, data_dir)
    path = new_run_dir(spark, "check_failures")
    table = table or "check_failures_" + path.rsplit("/", 1)[-1]
    return store_failures(spark, staged, resolved, table, path)


# Columns that every row about a vendor record must fill.
RECORD_COLUMNS = ["_surrogate_key", "facility_id", "city", "state_code", "match_confidence", "resolution_status", "created_at",
                  "measurement_period_start"]
# Checks declared on the resolved feed and the published tables.
PUBLISHED_NOT_NULL = {
    "resolved_feed": [*RECORD_COLUMNS, "data_completeness_pct"],
    "vendor_long_metrics": [*RECORD_COLUMNS, "metric_id", "metric_source", "metric_category", "metric_name"],
    "grades_fact": [*RECORD_COLUMNS, "data_completeness_pct", "match_method", "safety_grade", "valid_from"],
    "hospital_dimension": NOT_NULL["hospitals"],
    "unified_quality_fact": [c for c in model.UNIFIED_FACT.names if c not in ("measurement_period_end", "data_quality_flag")],
}
MATCH_LABELS = {"match_method": model.MATCH_METHODS, "resolution_status": model.RESOLUTION_STATUSES}
PUBLISHED_VALUES = {
    "resolved_feed": MATCH_LABELS,
    "vendor_long_metrics": MATCH_LABELS | {"metric_source": [model.VENDOR_SOURCE], "metric_category": [model.VENDOR_CATEGORY],
                                           "metric_name": model.MEASURES},
    "grades_fact": MATCH_LABELS,
    "hospital_dimension": {},
    "unified_quality_fact": {"metric_name": model.MEASURES},
}
PUBLISHED_UNIQUE = {
    "resolved_feed": ["_surrogate_key"],
    "vendor_long_metrics": ["_surrogate_key", "metric_id"],
    "grades_fact": ["_surrogate_key"],
    "hospital_dimension": ["_surrogate_key", "hospital_id"],
    "unified_quality_fact": ["metric_id"],
}
LINKED_TABLES = ["resolved_feed", "vendor_long_metrics", "grades_fact"]  # their hospitals must be in the master


def published_check_failures(tables: dict[str, DataFrame], hospitals: DataFrame) -> tuple[DataFrame, list[str]]:
    """Failing rows of every check on the published tables, and the names of all checks.

    Row-by-row checks of a table share one pass.
    """
    frames, names = [], []
    for name, df in tables.items():
        checks = [C.not_null(c, name) for c in PUBLISHED_NOT_NULL[name]]
        checks += [C.accepted_values(c, values, name) for c, values in PUBLISHED_VALUES[name].items()]
        if name == "hospital_dimension":
            checks.append(C.at_least("bed_count", 0, name))
        frames.append(C.failing_rows(df, checks, F.col("_surrogate_key")))
        names += [c.name for c in checks]
        for col in PUBLISHED_UNIQUE[name]:
            frames.append(_repeated_rows(name, df, col))
            names.append(f"unique:{name}.{col}")
        if name in LINKED_TABLES:
            frames.append(_orphan_rows(name, df, hospitals))
            names.append(f"relationship:{name}.hospital_id")
    return _union(frames), names


def model_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all checks on the resolved feed, long metrics, dimension and both facts: one row per check.

    Each table is written once and read back, so names are scored once per table that needs them. The
    failing rows are stored, and the report counts the stored rows. Failures warn and never stop a run.
    """
    feed, master = load_inputs(spark, data_dir)
    folder = new_run_dir(spark, "checked_models")

    def written(name: str, df: DataFrame) -> DataFrame:
        write_table(df, f"{folder}/{name}")
        return read_table(spark, f"{folder}/{name}")

    resolved = written("resolved_feed", resolved_current_feed(spark, data_dir))
    fact = written("grades_fact", first_seen_grades(feed, master, read_load_runs(spark, data_dir)))
    own = staged_quality_metrics(read_quality_metrics(spark, data_dir))
    tables = {
        "resolved_feed": resolved,
        "vendor_long_metrics": written("vendor_long_metrics", vendor_long_rows(resolved)),
        "grades_fact": fact,
        "hospital_dimension": written("hospital_dimension", hospital_dimension_df(master)),
        "unified_quality_fact": written("unified_quality_fact", unified_fact_df(own, fact)),
    }
    return published_check_report(spark, tables, master, "model_check_failures_" + folder.rsplit("/", 1)[-1], f"{folder}/failures")


def published_check_report(spark: SparkSession, tables: dict[str, DataFrame], master: DataFrame, table: str, path: str) -> DataFrame:
    """Run all checks of the published ``tables``, replace their failing rows in ``table``, and count those."""
    rows, names = published_check_failures(tables, master)
    stored = _store_rows(spark, rows, names, table, path)
    counts = stored.groupBy("check_name").agg(F.count(F.lit(1)).alias("failures"))
    report = spark.createDataFrame([(n,) for n in names], "check_name string").join(counts, "check_name", "left")
    return report.select("check_name", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")).withColumn("status", C.status_of(F.col("failures")))


def negative_bed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    hospitals = read_hospitals(spark, data_dir)
    return hospitals.where(F.col("bed_count") < 0).select("hospital_id", "cms_provider_id", "created_at", "updated_at", "bed_count")


def invalid_safety_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries whose grade text is present but not a number, in their own table."""
    feed = read_safety_grades(spark, data_dir)
    bad = feed.where(F.col("safety_grade").isNotNull() & ~is_decimal_text(F.col("safety_grade"))).select(
        "facility_id", "cms_provider_number", "grade_date", "loaded_at", F.col("safety_grade").alias("raw_safety_grade"))
    path = new_run_dir(spark, "quarantined_safety_grades")
    write_table(bad, path)
    return read_table(spark, path)


def source_freshness(spark: SparkSession, data_dir: str, now: datetime = datetime(2026, 1, 31)) -> DataFrame:
    """Freshness of each source at ``now``: warn when its newest load is over a day old."""
    return _union([
        C.freshness(read_hospitals(spark, data_dir), "hospitals", "created_at", now),
        C.freshness(read_quality_metrics(spark, data_dir), "hospital_quality_metrics", "created_at", now),
        C.freshness(read_safety_grades(spark, data_dir), "hospital_safety_grades", "loaded_at", now),
    ])


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries written more than once, identical in every column."""
    feed = read_safety_grades(spark, data_dir)
    return feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select(
        "facility_id", "cms_provider_number", "grade_date", "loaded_at", "copies")


def ccn_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider ids the master gives to more than one hospital; strict matching picks the lowest."""
    pairs = read_hospitals(spark, data_dir).where(F.col("cms_provider_id").isNotNull()).select("cms_provider_id", "hospital_id").distinct()
    return (
        pairs.groupBy("cms_provider_id")
        .agg(F.count(F.lit(1)).alias("hospital_count"), F.sort_array(F.collect_list("hospital_id")).alias("hospital_ids"),
             F.min("hospital_id").alias("chosen_hospital_id"))
        .where("hospital_count > 1")
    )
