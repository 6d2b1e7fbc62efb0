"""Versioned histories of the resolved feed, the master and the long vendor metrics.

Each history keeps every version a key had as the recurring run saw it; ``valid_to`` is the
next version's ``valid_from``. The recorded schedule is replayed in one pass (see
:mod:`vitalmerge.plans.runs`): a row's observation time is the first run that saw it, the
current row of a key at a run is its latest row seen by then, and
:func:`~vitalmerge.operators.history.versions_from_observations` keeps the observations that
open a version. This equals running :func:`~vitalmerge.operators.history.snapshot` at every run
time, without 400 sequential jobs.

Resolution does not depend on the run time (every run matches against the whole master), so
each delivery is resolved once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import clock_time, month_start
from ..operators.dedup import top_per_key
from ..operators.history import VALID_FROM, VERSION_AT, first_seen, versions_from_observations, with_validity, as_of
from ..sources import append_table, new_run_dir, read_hospitals, read_load_runs, read_table, write_table
from ..sources.workspace import path_exists
from . import model
from .resolution import load_inputs, resolve, resolved_columns
from .vendor_metrics import vendor_long_rows
from .runs import first_run_seeing
from .staging import staged_hospitals

HISTORY_COLUMNS = [VERSION_AT, VALID_FROM, "valid_to"]


def grade_versions(feed: DataFrame, master: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Type-2 history of the resolved feed at the recorded run times."""
    deliveries = feed.where(F.col("created_at") >= clock_time(model.LOAD_BEGIN))
    observed = first_run_seeing(deliveries, "created_at", load_runs)
    current = top_per_key(observed, model.FEED_KEY + ["observed_at"], [F.col("created_at").desc()])
    resolved = resolve(current, master, deliveries=deliveries).select(*model.RESOLVED_COLUMNS, "observed_at")
    return versions_from_observations(resolved, "_surrogate_key", "observed_at", compare=model.RESOLVED_COLUMNS).select(
        *model.RESOLVED_COLUMNS, *HISTORY_COLUMNS
    )


def grade_versions_from_log(feed: DataFrame, master: DataFrame) -> DataFrame:
    """One-pass backfill: every delivery (exact repeats once) is a version of its key, seen at
    its own load time; no delivery is collapsed into another."""
    deliveries = feed.where(F.col("created_at").isNotNull())
    one_per_time = top_per_key(deliveries, ["_surrogate_key", "created_at"], [])
    resolved = resolved_columns(resolve(one_per_time, master, deliveries=deliveries))
    stamped = resolved.withColumn(VERSION_AT, F.col("created_at")).withColumn(VALID_FROM, F.col("created_at"))
    return with_validity(stamped, "_surrogate_key").select(*model.RESOLVED_COLUMNS, *HISTORY_COLUMNS)


def first_seen_from_log(feed: DataFrame, master: DataFrame) -> DataFrame:
    """First-seen row of every record from the full delivery log.

    Resolution is row by row, so the earliest delivery of each key is picked first and only those
    are resolved. ``valid_to`` is the load time of the key's next delivery, found by aggregation:
    the distinct load times are combined before the shuffle, so no task holds all deliveries of a
    key, however many there are.
    """
    deliveries = feed.where(F.col("created_at").isNotNull())
    first = top_per_key(deliveries, ["_surrogate_key"], [F.col("created_at").asc()])
    times = deliveries.select("_surrogate_key", F.col("created_at").alias("__t")).distinct()
    following = (
        times.join(first.select("_surrogate_key", F.col("created_at").alias("__first")), "_surrogate_key")
        .where(F.col("__t") > F.col("__first"))
        .groupBy("_surrogate_key")
        .agg(F.min("__t").alias("valid_to"))
    )
    resolved = resolve(first.join(following, "_surrogate_key", "left"), master, deliveries=deliveries)
    return resolved.select(*model.RESOLVED_COLUMNS, F.col("created_at").alias(VERSION_AT), F.col("created_at").alias(VALID_FROM), "valid_to")


def hospital_versions(hospitals: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Type-2 history of the master: extracts are seen from ``coalesce(updated_at, created_at)``."""
    staged = hospitals.withColumn("__seen", F.coalesce("updated_at", "created_at"))
    observed = first_run_seeing(staged, "__seen", load_runs)
    current = top_per_key(observed, ["_surrogate_key", "observed_at"], [F.col("__seen").desc()]).drop("__seen")
    cols = model.STAGED_HOSPITALS.names
    return versions_from_observations(current.select(*cols, "observed_at"), "_surrogate_key", "observed_at", compare=cols).select(
        *cols, *HISTORY_COLUMNS
    )


def grades_fact_from_history(history: DataFrame) -> DataFrame:
    """First-seen version of every record, frozen: later versions never replace it."""
    return first_seen(history, "_surrogate_key").select(*model.GRADES_FACT.names)


def append_versions(spark: SparkSession, path: str, versions: DataFrame, key: str = "_surrogate_key") -> DataFrame:
    """Append the versions later than the last stored one to the history table at ``path``, and read it.

    A replayed run time appends nothing. ``valid_to`` is not stored but derived on read.
    """
    rows = versions.drop("valid_to")
    if path_exists(spark, path):
        last = read_table(spark, path).agg(F.max(VALID_FROM)).first()[0]
        rows = rows.where(F.col(VALID_FROM) > clock_time(last)) if last else rows
    append_table(rows, path)
    return with_validity(read_table(spark, path), key)


def _publish(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = new_run_dir(spark, job)
    write_table(df, path)
    return read_table(spark, path)


def _grade_history_df(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, master = load_inputs(spark, data_dir)
    return grade_versions(feed, master, read_load_runs(spark, data_dir))


def grade_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Type-2 history of resolved grades as the recurring load saw them.

    Runs later than the last one stored at ``path`` are appended; without a path a new table is begun.
    """
    return append_versions(spark, path or new_run_dir(spark, "grade_history"), _grade_history_df(spark, data_dir))


def grade_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade history rebuilt in one job from the full delivery log."""
    feed, master = load_inputs(spark, data_dir)
    return _publish(spark, grade_versions_from_log(feed, master), "grade_history_backfill")


def hospital_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Type-2 history of the hospital master at the recorded run times, appended to the table at ``path``."""
    hospitals = staged_hospitals(read_hospitals(spark, data_dir))
    versions = hospital_versions(hospitals, read_load_runs(spark, data_dir))
    return append_versions(spark, path or new_run_dir(spark, "hospital_history"), versions)


def metric_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Type-2 history of the long vendor metrics, keyed by metric id, appended to the table at ``path``.

    Every grade version yields seven metric versions with the same validity.
    """
    versions = vendor_long_rows(_grade_history_df(spark, data_dir), extra=HISTORY_COLUMNS)
    return append_versions(spark, path or new_run_dir(spark, "metric_history"), versions, "metric_id")


def grades_fact_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen grades over the history at the recorded run times (not written)."""
    return grades_fact_from_history(_grade_history_df(spark, data_dir))


def grades_as_of(spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 6, 1)) -> DataFrame:
    """The resolved grade table as the recurring load knew it at ``at``."""
    return as_of(_grade_history_df(spark, data_dir), at)


def frozen_match_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose frozen first-seen match differs from their latest version's match."""
    h = _grade_history_df(spark, data_dir)
    per_key = h.groupBy("_surrogate_key").agg(
        F.min_by(F.struct("facility_id", "hospital_id", "resolution_status"), F.col(VALID_FROM)).alias("first"),
        F.max_by(F.struct("hospital_id", "resolution_status", F.col(VALID_FROM).alias("vf")), F.col(VALID_FROM)).alias("latest"),
        F.count(F.lit(1)).alias("versions"),
    )
    differs = ~F.col("first.hospital_id").eqNullSafe(F.col("latest.hospital_id")) | ~F.col("first.resolution_status").eqNullSafe(
        F.col("latest.resolution_status")
    )
    return per_key.where((F.col("versions") > 1) & differs).select(
        "_surrogate_key",
        F.col("first.facility_id").alias("facility_id"),
        F.col("first.hospital_id").alias("first_hospital_id"),
        F.col("first.resolution_status").alias("first_status"),
        F.col("latest.hospital_id").alias("latest_hospital_id"),
        F.col("latest.resolution_status").alias("latest_status"),
        F.col("latest.vf").alias("latest_valid_from"),
    )


def hospital_history_as_of(spark: SparkSession, data_dir: str, at: datetime = datetime(2025, 6, 30)) -> DataFrame:
    """The hospital master as the recurring run knew it at ``at``, read from the stored history.

    Only what a run had seen by then appears; before the first run there are no rows.
    """
    return as_of(hospital_history(spark, data_dir), at)


def drift_by_month(history: DataFrame) -> DataFrame:
    """Per month of first loading: records, and how many of them changed hospital or status between
    their first and latest version. A change that the latest version undoes does not count."""
    per_key = history.groupBy("_surrogate_key").agg(
        F.min_by(F.struct("hospital_id", "resolution_status", "created_at"), F.col(VALID_FROM)).alias("first"),
        F.max_by(F.struct("hospital_id", "resolution_status"), F.col(VALID_FROM)).alias("latest"),
    )
    changed = lambda c: ~F.col(f"first.{c}").eqNullSafe(F.col(f"latest.{c}"))
    return (
        per_key.groupBy(month_start(F.col("first.created_at")).alias("load_month"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(changed("hospital_id")).alias("changed_hospital"),
            F.count_if(changed("resolution_status")).alias("changed_status"),
            F.count_if(changed("hospital_id") | changed("resolution_status")).alias("changed_records"),
        )
        .withColumn("changed_share", F.col("changed_records") / F.col("records"))
    )


def resolution_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records of each load month were later linked differently, to watch entity resolution over time."""
    return drift_by_month(_grade_history_df(spark, data_dir))


def first_seen_grades(feed: DataFrame, master: DataFrame, load_runs: DataFrame) -> DataFrame:
    """The grades fact computed directly: the first observation of each record at the recorded
    runs, with ``valid_to`` = the run of its next observation.

    Every later observation of a key carries a later load time, so it always opens a version;
    the first version therefore equals the first observation and only those rows need resolving.
    Gives the same rows as ``grades_fact_from_history(grade_versions(...))``.
    """
    deliveries = feed.where(F.col("created_at") >= clock_time(model.LOAD_BEGIN))
    observed = first_run_seeing(deliveries, "created_at", load_runs)
    current = top_per_key(observed, model.FEED_KEY + ["observed_at"], [F.col("created_at").desc()])
    timed = with_validity(current.withColumn(VALID_FROM, F.col("observed_at")).drop("observed_at"), "_surrogate_key")
    first = first_seen(timed, "_surrogate_key")
    return resolve(first, master, deliveries=deliveries).select(*model.RESOLVED_COLUMNS, F.col(VALID_FROM).alias(VERSION_AT), VALID_FROM, "valid_to")
