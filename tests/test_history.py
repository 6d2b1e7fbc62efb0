"""Type-2 history: snapshots, replays, point-in-time reads and the one-pass replay."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from vitalmerge.operators.history import as_of, first_seen, snapshot, versions_from_observations, with_validity
from vitalmerge.plans import model
from vitalmerge.plans.history import first_seen_grades, grade_versions, grades_fact_from_history
from vitalmerge.plans.resolution import current_feed, load_inputs, resolve, resolved_columns
from vitalmerge.sources import append_table, read_table

T = dt.datetime
RUNS = [
    (T(2025, 2, 1), [("A", 4.0), ("B", 3.0)]),
    (T(2025, 3, 1), [("A", 2.0), ("B", 3.0), ("C", None)]),
    (T(2025, 4, 1), [("A", 4.0), ("C", 5.0)]),
    (T(2025, 4, 1), [("A", 4.0), ("C", 5.0)]),  # the same run replayed
]


def run_snapshots(spark, runs, path):
    for run_at, rows in runs:
        current = spark.createDataFrame(rows, "k string, grade double")
        try:
            history = read_table(spark, path)
        except Exception:
            history = None
        append_table(snapshot(history, current, "k", run_at), path)
    return with_validity(read_table(spark, path), "k")


def test_snapshot_sequence(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/h"
    h = run_snapshots(spark, RUNS, path)
    assert h.count() == 6
    assert h.where(F.col("valid_to").isNull()).count() == 3
    firsts = {r.k: r.grade for r in first_seen(h, "k").collect()}
    assert firsts == {"A": 4.0, "B": 3.0, "C": None}
    at = {r.k: r.grade for r in as_of(h, T(2025, 3, 1)).collect()}
    assert at == {"A": 2.0, "B": 3.0, "C": None}
    # versions of a key never overlap and at most one is open
    rows = sorted(h.collect(), key=lambda r: (r.k, r.valid_from))
    for a, b in zip(rows, rows[1:]):
        if a.k == b.k:
            assert a.valid_to == b.valid_from


def test_one_pass_equals_repeated_snapshots(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/h"
    iterated = run_snapshots(spark, RUNS, path)
    observations = spark.createDataFrame(
        [(k, g, t) for t, rows in RUNS[:3] for k, g in rows], "k string, grade double, observed_at timestamp_ntz")
    one_pass = versions_from_observations(observations, "k", "observed_at", compare=["k", "grade"])
    cols = ["k", "grade", "version_at", "valid_from", "valid_to"]
    assert sorted(one_pass.select(*cols).collect(), key=repr) == sorted(iterated.select(*cols).collect(), key=repr)


def test_grade_history_equals_snapshots_at_each_run(spark, small_dir):
    """The one-pass grade history over a schedule equals a snapshot taken at every run."""
    feed, master = load_inputs(spark, small_dir)
    times = [T(2025, 1, 1, 2), T(2025, 2, 14, 3), T(2025, 2, 14, 3), T(2025, 5, 3), T(2025, 9, 30, 23)]
    runs = spark.createDataFrame([(i, t, "scheduled") for i, t in enumerate(times)], "run_id long, run_at timestamp_ntz, run_kind string")
    one_pass = grade_versions(feed, master, runs)
    path = tempfile.mkdtemp(prefix="grades-") + "/h"
    for t in times:
        current = resolved_columns(resolve(current_feed(feed, as_of=t), master))
        try:
            history = read_table(spark, path)
        except Exception:
            history = None
        append_table(snapshot(history, current, "_surrogate_key", t), path)
    iterated = with_validity(read_table(spark, path), "_surrogate_key").select(*one_pass.columns)
    assert one_pass.exceptAll(iterated).count() == 0 and iterated.exceptAll(one_pass).count() == 0
    # the grades fact computed directly equals first-seen over the history
    direct = first_seen_grades(feed, master, runs)
    via_history = grades_fact_from_history(one_pass)
    assert direct.exceptAll(via_history).count() == 0 and via_history.exceptAll(direct).count() == 0
    assert direct.columns == model.GRADES_FACT.names


def test_first_seen_from_log_equals_first_backfill_version(spark, odd_dir):
    from vitalmerge.plans.history import first_seen_from_log, grade_versions_from_log

    feed, master = load_inputs(spark, odd_dir)
    direct = first_seen_from_log(feed, master)
    via_history = first_seen(grade_versions_from_log(feed, master), "_surrogate_key").select(*direct.columns)
    assert direct.exceptAll(via_history).count() == 0 and via_history.exceptAll(direct).count() == 0
