"""Streaming jobs equal their batch counterparts, across batch sizes, restarts and retries."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vitalmerge.functions import month_start
from vitalmerge.plans.feed_profile import current_first_party_metrics
from vitalmerge.plans.history import grade_versions_from_log
from vitalmerge.plans.resolution import load_inputs
from vitalmerge.streaming import stream_feed_and_master, stream_quality_metrics_ingest, stream_status_counts


def land_in_parts(src_dir, name, dst_dir, parts, upto=None):
    """Copy a table into ``dst_dir/<name>.parquet/`` as ``parts`` files (the first ``upto`` only)."""
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    folder = f"{dst_dir}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_metrics_stream_keeps_latest_restatement(spark, odd_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    land_in_parts(odd_dir, "hospital_quality_metrics", landing, 3)
    streamed = stream_quality_metrics_ingest(spark, landing, max_files_per_trigger=1)
    batch = current_first_party_metrics(spark, odd_dir).drop("restatements")
    assert streamed.count() == batch.count()
    # ties between different rows of one id and time may keep either row
    keys = ["metric_id", "created_at"]
    assert same(streamed.select(*keys), batch.select(*keys))
    assert same(streamed, batch.select(streamed.columns))


def test_status_counts_equal_backfill_counts(spark, small_dir):
    landing = tempfile.mkdtemp(prefix="landing-")
    shutil.copy(f"{small_dir}/hospitals.parquet", f"{landing}/hospitals.parquet")
    land_in_parts(small_dir, "hospital_safety_grades", landing, 3)
    counts = stream_status_counts(spark, landing, max_files_per_trigger=1)
    feed, master = load_inputs(spark, small_dir)
    expected = grade_versions_from_log(feed, master).groupBy(
        month_start(F.col("valid_from")).alias("load_month"), "resolution_status").agg(F.count(F.lit(1)).alias("deliveries"))
    assert same(counts, expected)


def test_retried_metric_batch_replaces_only_itself(spark, odd_dir):
    from vitalmerge.sources import read_quality_metrics
    from vitalmerge.streaming.metrics_ingest import current_metrics, store_metrics_batch

    path = f"{tempfile.mkdtemp(prefix='metrics-')}/current"
    handle, rows = store_metrics_batch(path), read_quality_metrics(spark, odd_dir)
    handle(rows.where("created_at >= '2025-06-01'"), 0)
    handle(rows.where("created_at < '2025-06-01'").limit(5), 1)
    handle(rows.where("created_at < '2025-06-01'"), 1)
    expected = current_first_party_metrics(spark, odd_dir)
    assert same(current_metrics(spark, path), expected.select(current_metrics(spark, path).columns))
