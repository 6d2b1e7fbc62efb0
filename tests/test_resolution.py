"""Entity resolution on hand-written master and feed rows, including the awkward cases."""

import datetime as dt

from pyspark.sql import functions as F

from vitalmerge.plans import model
from vitalmerge.plans.resolution import current_feed, fuzzy_candidates, resolve, resolved_columns
from vitalmerge.plans.staging import staged_hospitals, staged_safety_grades
from vitalmerge.sources import HOSPITALS, SAFETY_GRADES

T = dt.datetime

# Hospitals, provider ids and facilities below are made up for the test.
MASTER = [
    ("H1", "010001", "Mercy General Hospital", "Austin", "TX", 450, T(2024, 6, 1)),
    ("H2", "010002", "St Mary Hospital", "Dallas", "TX", 99, T(2025, 1, 5)),
    ("H3", "010003", "Lakeside Clinic East", "Reno", "NV", 100, T(2025, 1, 6)),
    ("H4", "010004", "Lakeside Clinic West", "Reno", "NV", -1, T(2025, 2, 1)),
    ("H5", "010005", "Oak Ridge Surgery", "Boise", "ID", None, T(2025, 2, 2)),
    ("H6", "010005", "Oak Ridge Annex", "Boise", "ID", 0, T(2025, 2, 3)),
]

# facility, CCN, name, city, state -> expected hospital and status
CASES = [
    ("V1", "010001", "Totally Different Name", "Miami", "FL", "H1", "matched_strict"),  # the id alone decides
    ("V2", None, "st. marys hospital", "DALLAS", "tx", "H2", "matched_fuzzy"),  # case folded
    ("V3", "999999", "Mercy General Hospital", "Austin", "TX", None, "unmatched"),  # unknown id: no fuzzy retry
    ("V4", None, "Mercy General Hospital", "Houston", "TX", None, "unmatched"),  # wrong city
    ("V5", None, "Oak Ridge Surgery", "Austin", "TX", None, "unmatched"),  # right block, low score
    ("V6", None, "Lakeside Clinic", "Reno", "NV", "H3", "matched_fuzzy"),  # ties: lowest id
    ("V7", None, "Lakeside Clinic West", "Reno", "NV", "H4", "matched_fuzzy"),  # 100 beats 98
    ("V8", "", "Mercy General Hosp", "Austin", "TX", None, "unmatched"),  # empty id is not NULL
    ("V9", None, None, "Austin", "TX", None, "unmatched"),  # NULL name
    ("V10", "010005", "Oak Ridge Annex", "Boise", "ID", "H5", "matched_strict"),  # shared CCN: lowest id
    ("V11", None, "Mercy General Hospital", None, "TX", None, "unmatched"),  # NULL block key
]


def master_df(spark):
    rows = [(h, c, n, None, "US", s, city, "Acute Care", "Teaching", beds, created, None) for h, c, n, city, s, beds, created in MASTER]
    return staged_hospitals(spark.createDataFrame(rows, HOSPITALS))


def feed_df(spark, cases=CASES, loaded=T(2025, 3, 2)):
    rows = [(f, c, n, "1 Main St", s, city, "00000", "4", 50.0, 60.0, 70.0, 1.0, None, 95.0, loaded, T(2025, 2, 1))
            for f, c, n, city, s, *_ in cases]
    return staged_safety_grades(spark.createDataFrame(rows, SAFETY_GRADES))


def test_cases_resolve_as_expected(spark):
    out = resolved_columns(resolve(feed_df(spark), master_df(spark)))
    assert out.columns == model.RESOLVED_COLUMNS
    got = {r.facility_id: (r.hospital_id, r.resolution_status, r.match_confidence, r.match_method) for r in out.collect()}
    assert len(got) == len(CASES)
    labels = {"matched_strict": (1.0, "cms_provider_id"), "matched_fuzzy": (0.6, "jaro_winkler_city_state"), "unmatched": (0.0, None)}
    for f, _c, _n, _city, _s, hospital, status in CASES:
        assert got[f] == (hospital, status, *labels[status]), f


def test_one_row_per_input_row_even_with_repeated_master_rows(spark):
    master = master_df(spark)
    doubled = master.unionByName(master)
    out = resolve(feed_df(spark), doubled)
    assert out.count() == len(CASES)
    assert out.select("_surrogate_key").distinct().count() == len(CASES)


def test_fuzzy_candidates_list_every_hospital_over_the_threshold(spark):
    feed = feed_df(spark).where(F.col("cms_provider_id").isNull())
    cands = {(r.name_upper, r.hospital_id): r.score for r in fuzzy_candidates(feed, master_df(spark)).collect()}
    assert cands[("LAKESIDE CLINIC", "H3")] == cands[("LAKESIDE CLINIC", "H4")] >= 90
    assert cands[("LAKESIDE CLINIC WEST", "H4")] == 100
    assert ("OAK RIDGE SURGERY", "H5") not in cands


def test_current_feed_keeps_latest_delivery_per_key(spark):
    first = feed_df(spark, CASES[:2], loaded=T(2025, 3, 2))
    later = feed_df(spark, CASES[:2], loaded=T(2025, 4, 2))
    old = feed_df(spark, CASES[2:3], loaded=T(2024, 12, 31))
    cur = current_feed(first.unionByName(later).unionByName(old))
    rows = cur.collect()
    assert sorted(r.facility_id for r in rows) == ["V1", "V2"]
    assert {r.created_at for r in rows} == {T(2025, 4, 2)}


def test_grid_block_join_produces_each_pair_once(spark):
    from vitalmerge.plans.resolution import salted_block_join

    left = [("C", "S", f"L{i}") for i in range(40)] + [("D", "S", "L0"), ("E", "S", "only-left")]
    right = [("C", "S", f"R{i}") for i in range(25)] + [("D", "S", "R0"), ("F", "S", "only-right")]
    l = spark.createDataFrame(left, "city_upper string, state_upper string, left_name string")
    r = spark.createDataFrame(right, "city_upper string, state_upper string, right_name string")
    got = sorted(tuple(x) for x in salted_block_join(l, r, pairs_per_task=7).select("city_upper", "left_name", "right_name").collect())
    want = sorted((a[0], a[2], b[2]) for a in left for b in right if a[:2] == b[:2])
    assert got == want


def test_records_without_city_or_name_stay_unmatched(spark):
    feed = feed_df(spark).where("cms_provider_id is null")
    bare = feed.withColumns({c: F.lit(None).cast("string") for c in ("city", "facility_name")})
    out = resolve(bare.unionByName(bare), master_df(spark))
    assert out.count() == 2 * feed.count() > 0 and out.where("hospital_id is not null").isEmpty()


def test_feed_and_master_are_read_once_for_their_names(spark, tmp_path):
    feed_df(spark).write.parquet(f"{tmp_path}/feed")
    master_df(spark).write.parquet(f"{tmp_path}/master")
    resolved = resolve(spark.read.parquet(f"{tmp_path}/feed"), spark.read.parquet(f"{tmp_path}/master"))
    # Left to read: the feed's own rows and the master's provider ids.
    assert len(resolved._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("|").split("Relation [")) == 3
