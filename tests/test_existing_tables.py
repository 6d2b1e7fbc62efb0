"""Jobs that write continue the tables they are given."""

import datetime as dt
import tempfile
import uuid

import pytest
from vitalmerge.operators.history import versions_from_observations
from vitalmerge.plans.history import append_versions, hospital_history
from vitalmerge.plans.quality import store_check_failures
from vitalmerge.sources import read_table

T = dt.datetime


def test_history_appends_only_later_versions(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/h"
    rows = [("A", 1, T(2025, 1, 1)), ("A", 2, T(2025, 2, 1)), ("B", 5, T(2025, 2, 1))]
    seen = lambda n: versions_from_observations(spark.createDataFrame(rows[:n], "k string, v int, at timestamp_ntz"), "k", "at")
    assert append_versions(spark, path, seen(1), "k").count() == 1
    for _ in range(2):  # the second time is a replay
        stored = {(r.k, r.v): r.valid_to for r in append_versions(spark, path, seen(3), "k").collect()}
        assert stored == {("A", 1): T(2025, 2, 1), ("A", 2): None, ("B", 5): None}


@pytest.mark.parametrize("keys", [["A", "A"], ["A", None]])
def test_history_refuses_null_and_repeated_keys(spark, keys):
    rows = spark.createDataFrame([(k, v, T(2025, 1, 1)) for v, k in enumerate(keys)], "k string, v int, at timestamp_ntz")
    with pytest.raises(Exception, match="NULL or repeated k"):
        versions_from_observations(rows, "k", "at").collect()


def test_hospital_history_replayed_into_its_table(spark, small_dir):
    path = tempfile.mkdtemp(prefix="history-") + "/h"
    first = hospital_history(spark, small_dir, path).count()
    assert hospital_history(spark, small_dir, path).count() == first == read_table(spark, path).count()


def test_stored_failures_replace_those_of_the_last_run(spark, small_dir):
    table = "failures_" + uuid.uuid4().hex
    first = store_check_failures(spark, small_dir, table).count()
    assert first > 0 and store_check_failures(spark, small_dir, table).count() == first
