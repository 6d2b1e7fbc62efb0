"""Checks of new months only, against counting everything known by the end of each month."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from vitalmerge.plans.monthly_checks import UNDATED, check_new_months, source_checks_by_month
from vitalmerge.plans.quality import NOT_NULL, UNIQUE, staged_sources


def rows_by_month(df):
    rows = [r.asDict() for r in df.collect()]
    return [(r["created_at"].date().replace(day=1) if r["created_at"] else UNDATED, r) for r in rows]


def expected_failures(staged):
    """(check, month) -> failing rows, for the checks that look at other rows and those of single rows."""
    found, tables = {}, {name: rows_by_month(df) for name, df in staged.items()}
    for table, column in UNIQUE:
        for month in {m for m, _ in tables[table]}:
            known = Counter(r[column] for m, r in tables[table] if m <= month and r[column] is not None)
            found[f"unique:{table}.{column}", month] = sum(known[r[column]] > 1 for m, r in tables[table] if m == month)
    for table, columns in NOT_NULL.items():
        for month in {m for m, _ in tables[table]}:
            for column in columns:
                found[f"not_null:{table}.{column}", month] = sum(r[column] is None for m, r in tables[table] if m == month)
    for month in {m for m, _ in tables["hospital_quality_metrics"]}:
        known = {r["hospital_id"] for m, r in tables["hospitals"] if m <= month} | {None}
        found["relationship:hospital_quality_metrics.hospital_id", month] = sum(
            r["hospital_id"] not in known for m, r in tables["hospital_quality_metrics"] if m == month)
    return found


def test_months_checked_one_run_after_the_other(spark, odd_dir, tmp_path):
    staged = {name: df.cache() for name, df in staged_sources(spark, odd_dir).items()}
    expected = expected_failures(staged)
    until = lambda t: {n: df.where(F.col("created_at").isNull() | (F.col("created_at") < F.lit(t))) for n, df in staged.items()}
    late = until(dt.datetime(2025, 9, 1)) | {"hospitals": until(dt.datetime(2025, 3, 1))["hospitals"]}  # some hospitals come last
    for part in (until(dt.datetime(2025, 4, 10)), late, staged, staged):
        found = check_new_months(part, f"{tmp_path}/checks").collect()
    got = {(r.check_name, r.load_month): r.failures for r in found}
    assert len(got) == len(found) and {k: got[k] for k in expected} == expected
    assert sum(n > 0 for (check, _), n in expected.items() if check.startswith(("unique", "relation"))) > 5
    whole = {(r.check_name, r.load_month or UNDATED): (r.rows_checked, r.failures) for r in source_checks_by_month(spark, odd_dir).collect()}
    assert whole == {(r.check_name, r.load_month): (r.rows_checked, r.failures) for r in found}
