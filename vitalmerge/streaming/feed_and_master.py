"""Keep the resolved feed current while the feed and the hospital master both stream in.

A record's hospital depends only on its provider id or on its name and city. The state is therefore
kept as three tables: the deliveries, the hospitals, and the scores of all name pairs that may link.
A new name is scored once against the hospitals of its city known by then, a new hospital once against
the names stored for its city. Records stored long ago are linked by the hospital that turns up
today without being written again: the current table joins the three.

Each batch writes a partition of its own, which a retried batch replaces; scores are stored before the
names they cover. The result is the same however rows are split into batches and whichever table comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..plans import model
from ..plans.name_scores import update_name_scores
from ..plans.resolution import current_feed, resolve, resolved_columns
from ..plans.staging import staged_hospitals, staged_safety_grades
from ..sources import HOSPITALS, SAFETY_GRADES, new_run_dir
from .common import open_stream, read_state, run_to_completion


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def store_deliveries(work_dir: str):
    """The ``foreachBatch`` handler of the feed: the batch's latest delivery of each record, and its new names."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        loaded = batch.where(F.col("loaded_at") >= F.lit(model.LOAD_BEGIN).cast("timestamp_ntz"))
        _write_batch(latest_per_key(loaded, model.RAW_FEED_KEY, "loaded_at"), f"{work_dir}/deliveries", batch_id)
        stored = batch.sparkSession.read.schema(SAFETY_GRADES).parquet(f"{work_dir}/deliveries/batch_id={batch_id}")
        no_hospitals = staged_hospitals(batch.sparkSession.createDataFrame([], HOSPITALS))
        update_name_scores(staged_safety_grades(stored), no_hospitals, f"{work_dir}/name_scores")

    return handle


def store_hospitals(work_dir: str):
    """The ``foreachBatch`` handler of the master: the batch's extracts, and their new names."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.distinct(), f"{work_dir}/hospitals", batch_id)
        stored = batch.sparkSession.read.schema(HOSPITALS).parquet(f"{work_dir}/hospitals/batch_id={batch_id}")
        no_deliveries = staged_safety_grades(batch.sparkSession.createDataFrame([], SAFETY_GRADES))
        update_name_scores(no_deliveries, staged_hospitals(stored), f"{work_dir}/name_scores")

    return handle


def current_resolved_feed(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest delivery of each record with the best hospital among those that have arrived."""
    feed = current_feed(staged_safety_grades(read_state(spark, f"{work_dir}/deliveries", SAFETY_GRADES)))
    master = staged_hospitals(read_state(spark, f"{work_dir}/hospitals", HOSPITALS))
    scores = read_state(spark, f"{work_dir}/name_scores/scores", "city_upper string, state_upper string, left_name string, right_name string, score int")
    return resolved_columns(resolve(feed, master, scored=scores.distinct()))


def stream_feed_and_master(spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all deliveries and hospitals that are available, and return the resolved feed.

    ``work_dir`` keeps the tables and both streams' progress between runs.
    """
    work_dir = work_dir or new_run_dir(spark, "stream_feed_and_master")
    handlers = {"hospital_safety_grades": store_deliveries, "hospitals": store_hospitals}
    for name, handler in handlers.items():
        stream = open_stream(spark, data_dir, name, max_files_per_trigger)
        run_to_completion(stream, handler(work_dir), f"{work_dir}/checkpoints/{name}", f"current_{name}")
    return current_resolved_feed(spark, work_dir)
