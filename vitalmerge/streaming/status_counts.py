"""Running counts of resolved deliveries by load month and resolution status.

Each micro-batch of distinct new deliveries is resolved and recorded (row fingerprint, load
month, status) in a table partitioned by ``batch_id``; the running counts are one aggregation
over that table. Deliveries already recorded by an earlier batch are skipped by fingerprint, so
exact repeats count once however they arrive, and a retried batch overwrites its own partition.
Exact repeats share their load month, so the table is also partitioned by load month and the
fingerprint lookup reads only the months present in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import month_start
from ..sources import SAFETY_GRADES, new_run_dir, read_hospitals
from ..plans.resolution import resolve
from ..plans.staging import staged_hospitals, staged_safety_grades
from .common import open_stream, read_state, run_to_completion
from .feed_ingest import _partition_writer, _stored, skip_stored


def _fingerprint(df: DataFrame):
    """Hash of every raw column (NULL-aware), identifying exact repeats."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in SAFETY_GRADES.names]), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256)


def count_batch(spark: SparkSession, master: DataFrame, path: str):
    write = _partition_writer(spark, path, "batch_id", "load_month")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = (
            batch.where(F.col("loaded_at").isNotNull())
            .withColumn("fingerprint", _fingerprint(batch))
            .withColumn("load_month", month_start(F.col("loaded_at")))
            .dropDuplicates(["fingerprint"])
        )
        stored = _stored(spark, path, ["fingerprint", "load_month"], batch_id)
        if stored is not None:
            fresh = skip_stored(fresh, stored, ["fingerprint", "load_month"], "load_month")
        staged = staged_safety_grades(fresh, keep=["fingerprint"])
        rows = resolve(staged, master).select("fingerprint", month_start(F.col("created_at")).alias("load_month"), "resolution_status")
        write(rows, batch_id)

    return handle


def stream_status_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    work_dir = work_dir or new_run_dir(spark, "stream_status_counts")
    master = staged_hospitals(read_hospitals(spark, data_dir))
    stream = open_stream(spark, data_dir, "hospital_safety_grades", max_files_per_trigger)
    path = f"{work_dir}/deliveries"
    run_to_completion(stream, count_batch(spark, master, path), f"{work_dir}/checkpoint", "status_counts")
    return read_state(spark, path, "resolution_status string, load_month date").groupBy("load_month", "resolution_status").agg(F.count(F.lit(1)).alias("deliveries"))
