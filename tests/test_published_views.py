"""Match accuracy, drift, rankings as published and checks of published tables, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from vitalmerge.plans import history, quality, reports

T = dt.datetime
VERSIONS = ("_surrogate_key string, hospital_id string, resolution_status string, safety_grade double, data_completeness_pct double, "
            "measurement_period_start timestamp_ntz, created_at timestamp_ntz, valid_from timestamp_ntz")
JAN, FEB = T(2025, 1, 1), T(2025, 2, 1)


def versions(spark, rows):
    """Rows: key, hospital, status, grade, completeness, seen at; all describe January 2025."""
    return spark.createDataFrame([(*r[:5], JAN, r[5], r[5]) for r in rows], VERSIONS)


def test_drift_compares_first_and_latest_version_only(spark):
    rows = [
        ("k1", "H1", "matched_strict", 4.0, 95.0, JAN),
        ("k2", None, "unmatched", 4.0, 95.0, JAN), ("k2", "H2", "matched_fuzzy", 4.0, 95.0, FEB),
        ("k3", "H1", "matched_strict", 4.0, 95.0, JAN), ("k3", "H2", "matched_strict", 4.0, 95.0, FEB), ("k3", "H1", "matched_strict", 3.0, 95.0, T(2025, 3, 1)),
        ("k4", "H1", "matched_strict", 4.0, 95.0, FEB), ("k4", "H3", "matched_strict", 4.0, 95.0, T(2025, 3, 1)),
    ]
    got = [tuple(r) for r in history.drift_by_month(versions(spark, rows)).orderBy("load_month").collect()]
    assert got == [(dt.date(2025, 1, 1), 3, 1, 1, 1, 1 / 3), (dt.date(2025, 2, 1), 1, 1, 0, 1, 1.0)]


def test_published_ranking_stays_while_revisions_move_it(spark):
    later = T(2025, 9, 15)
    rows = [
        ("a", "H1", "matched_strict", 5.0, 95.0, FEB), ("a", "H1", "matched_strict", 2.0, 95.0, later),
        ("b", "H2", "matched_strict", 4.0, 95.0, FEB),
        ("c", "H3", "matched_strict", 4.0, 90.0, FEB), ("c", "H3", "matched_strict", 4.0, 80.0, later),  # no longer complete
        ("d", "H4", "matched_strict", 3.0, 95.0, FEB), ("d", "H9", "matched_strict", 5.0, 95.0, later),  # another hospital now
        ("e", "H5", "matched_strict", 5.0, 95.0, later),  # not yet published
        ("f", "H2", "matched_strict", 5.0, 95.0, T(2025, 3, 1)),  # second record of a hospital
        ("g", None, "unmatched", 5.0, 95.0, FEB),
    ]
    got = [tuple(r)[1:] for r in reports.published_ranking(versions(spark, rows), T(2025, 9, 1)).orderBy("hospital_id").collect()]
    assert got == [("H1", 5.0, 1, 2.0, 2, -1), ("H2", 4.0, 2, 4.0, 1, 1), ("H3", 4.0, 2, None, None, None), ("H4", 3.0, 4, None, None, None)]


def test_latest_time_gives_the_same_ranking_as_the_report(spark, odd_dir):
    published = reports.ranking_as_published(spark, odd_dir, T(2030, 1, 1)).select("grade_month", "hospital_id", "published_grade", "published_rank")
    usual = reports.rank_hospitals(spark, odd_dir)
    assert sorted(map(tuple, published.collect())) == sorted(map(tuple, usual.collect()))


def test_hospital_history_as_of_knows_only_what_a_run_had_seen(spark, odd_dir):
    at = T(2025, 6, 30)
    rows = history.hospital_history_as_of(spark, odd_dir, at).collect()
    assert rows and len({r._surrogate_key for r in rows}) == len(rows)
    assert all(r.valid_from <= at and (r.valid_to is None or r.valid_to > at) and (r.updated_at or r.created_at) <= at for r in rows)
    assert history.hospital_history_as_of(spark, odd_dir, T(2024, 1, 1)).count() == 0


def test_all_checks_of_published_tables_report_their_failures(spark, odd_dir):
    report = {r.check_name: (r.failures, r.status) for r in quality.model_check_report(spark, odd_dir).collect()}
    assert len(report) == 68
    assert all((status == "warn") == (failures > 0) for failures, status in report.values())
    hospitals = quality.staged_sources(spark, odd_dir)["hospitals"]
    ids = [r.hospital_id for r in hospitals.where("hospital_id is not null").collect()]
    assert report["unique:hospital_dimension.hospital_id"][0] == sum(ids.count(x) > 1 for x in ids) > 0
    assert report["range:hospital_dimension.bed_count"][0] == hospitals.where(F.col("bed_count") < 0).count() > 0
    assert report["unique:resolved_feed._surrogate_key"] == (0, "pass")
