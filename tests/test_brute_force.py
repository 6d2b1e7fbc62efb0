"""Jobs without an exact SQL statement, checked against brute-force versions."""

import math

import numpy as np

from vitalmerge.plans import feed_profile, quality

from compare import duck


def test_approx_distinct_within_five_percent(spark, mid_dir):
    got = {r.grade_month: r for r in feed_profile.approx_distinct_by_month(spark, mid_dir).collect()}
    exact = duck(mid_dir).execute("""
        SELECT date_trunc('month', grade_date)::DATE AS m, count(*), count(DISTINCT facility_id), count(DISTINCT cms_provider_number)
        FROM hospital_safety_grades GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for m, rows, facilities, ccns in exact:
        r = got[m]
        assert r.row_count == rows
        assert abs(r.est_facilities - facilities) <= 0.05 * facilities
        assert abs(r.est_ccns - ccns) <= 0.05 * ccns


def test_approx_quantiles_within_one_percent_of_rank(spark, odd_dir):
    got = {r.state: r for r in feed_profile.approx_infection_quantiles(spark, odd_dir).collect()}
    rows = duck(odd_dir).execute("SELECT state, infection_score FROM hospital_safety_grades WHERE infection_score IS NOT NULL").fetchall()
    groups = {}
    for state, v in rows:
        groups.setdefault(state, []).append(v)
    assert set(got) == set(groups)
    for state, values in groups.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[state].scored_rows == n
        for q, est in ((0.5, got[state].p50), (0.9, got[state].p90)):
            exact_rank = math.ceil(q * n)  # smallest v with at least q*n values <= v
            exact = values[max(exact_rank, 1) - 1]
            lo, hi = np.searchsorted(values, est, "left") + 1, np.searchsorted(values, est, "right")
            close_in_rank = lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1
            close_in_value = abs(est - exact) <= 0.02 * max(abs(exact), 1e-9)
            assert close_in_rank or close_in_value, (state, q, est, exact)


def test_stored_failures_agree_with_the_report(spark, odd_dir):
    report = {r.check_name: r.failures for r in quality.quality_report(spark, odd_dir).collect()}
    stored = {r.check_name: r["count"] for r in quality.store_check_failures(spark, odd_dir).groupBy("check_name").count().collect()}
    assert {k: v for k, v in report.items() if v} == stored
    # a NULL checked value is stored as NULL, never as text
    nulls = quality.store_check_failures(spark, odd_dir).where("check_name LIKE 'not_null:%'")
    assert nulls.where("failed_value IS NOT NULL").count() == 0
