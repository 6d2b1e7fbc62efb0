"""Stream first-party metrics into a current table holding the latest restatement per id.

Each micro-batch is reduced to its latest row per id and written as a partition of its own; a retried
batch replaces only what it wrote before, and no stored row of another batch is ever rewritten.
Reading takes the latest row of each id, so repeats change nothing. Progress lives in the stream's
checkpoint for restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..sources import QUALITY_METRICS, new_run_dir
from .common import open_stream, read_state, run_to_completion

COLUMNS = QUALITY_METRICS.names


def store_metrics_batch(current_path: str):
    """The ``foreachBatch`` handler that stores a batch's latest row per id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = latest_per_key(batch.select(*COLUMNS), ["metric_id"], "created_at")
        (latest.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(current_path))

    return handle


def current_metrics(spark: SparkSession, current_path: str) -> DataFrame:
    """The latest stored row of each metric id."""
    return latest_per_key(read_state(spark, current_path, QUALITY_METRICS).select(*COLUMNS), ["metric_id"], "created_at")


def stream_quality_metrics_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert the streamed metrics by id; returns the current table after all available rows."""
    work_dir = work_dir or new_run_dir(spark, "stream_quality_metrics_ingest")
    stream = open_stream(spark, data_dir, "hospital_quality_metrics", max_files_per_trigger)
    current_path = f"{work_dir}/current"
    run_to_completion(stream, store_metrics_batch(current_path), f"{work_dir}/checkpoint", "metrics_ingest")
    return current_metrics(spark, current_path)
