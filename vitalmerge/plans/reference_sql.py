"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each constant is one SELECT over the raw tables registered as views under their own names
(``hospitals``, ``hospital_safety_grades``, ``hospital_quality_metrics``, ``load_runs``). Shared
steps are written once as CTE fragments and composed into the per-query statements below.

DuckDB's Jaro-Winkler works on UTF-8 bytes, so each pair's characters are first mapped to
distinct single bytes (which keeps equality of characters and hence the score), and ``ß`` is
spelt ``SS`` before upper-casing, as full Unicode upper-casing does.
"""

from __future__ import annotations

DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _ts(col: str) -> str:
    return f"coalesce(strftime({col}, '%Y-%m-%d %H:%M:%S.%f'), '__null__')"


def _upper(col: str) -> str:
    return f"upper(replace({col}, 'ß', 'SS'))"


def _char_bytes(a: str, b: str) -> str:
    chars = f"list_distinct(string_split({a} || {b}, ''))"
    return (f"array_to_string({chars}, '')",
            f"array_to_string(list_transform(range(1, len({chars}) + 1), lambda i: chr(i::INT)), '')")


def jaro_winkler_sql(a: str, b: str) -> str:
    src, dst = _char_bytes(a, b)
    return f"jaro_winkler_similarity(translate({a}, {src}, {dst}), translate({b}, {src}, {dst}))"


def score_sql(a: str, b: str) -> str:
    return f"floor(100 * {jaro_winkler_sql(a, b)} + 1e-9)::BIGINT"


STAGED_FEED = f"""
stg_feed AS (
  SELECT md5(concat_ws('-', coalesce(facility_id, '__null__'), coalesce(cms_provider_number, '__null__'), {_ts('grade_date')})) AS _surrogate_key,
         facility_id, cms_provider_number AS cms_provider_id, facility_name, address_line_1, state AS state_code, city, zip_code,
         CASE WHEN regexp_matches(trim(safety_grade), '{DECIMAL}') THEN trim(safety_grade)::DOUBLE END AS safety_grade,
         infection_score, surgical_problems_score, medication_safety_score, hospital_acquired_infection_rate, fall_injury_rate,
         data_completeness_pct, loaded_at AS created_at, grade_date AS measurement_period_start
  FROM hospital_safety_grades
)"""

STAGED_HOSPITALS = f"""
stg_hospitals AS (
  SELECT md5(concat_ws('-', coalesce(hospital_id, '__null__'), coalesce(cms_provider_id, '__null__'), {_ts('created_at')})) AS _surrogate_key, *
  FROM hospitals
)"""

FEED_COLS = ("_surrogate_key, facility_id, cms_provider_id, facility_name, address_line_1, state_code, city, zip_code, safety_grade, "
             "infection_score, surgical_problems_score, medication_safety_score, hospital_acquired_infection_rate, fall_injury_rate, "
             "data_completeness_pct, created_at, measurement_period_start")
TIE = "facility_name NULLS FIRST, address_line_1 NULLS FIRST, state_code NULLS FIRST, city NULLS FIRST, zip_code NULLS FIRST, safety_grade NULLS FIRST, infection_score NULLS FIRST, surgical_problems_score NULLS FIRST, medication_safety_score NULLS FIRST, hospital_acquired_infection_rate NULLS FIRST, fall_injury_rate NULLS FIRST, data_completeness_pct NULLS FIRST"

CURRENT_FEED = f"""
current_feed AS (
  SELECT * FROM stg_feed WHERE created_at >= TIMESTAMP '2025-01-01'
  QUALIFY row_number() OVER (PARTITION BY facility_id, cms_provider_id, measurement_period_start ORDER BY created_at DESC, {TIE}) = 1
)"""

# Fuzzy links: best master hospital per (city, state, name) signature of feed rows without CCN.
FUZZY_LINKS = f"""
fuzzy_sigs AS (
  SELECT DISTINCT {_upper('city')} AS cu, {_upper('state_code')} AS su, {_upper('facility_name')} AS nu
  FROM stg_feed WHERE cms_provider_id IS NULL AND city IS NOT NULL AND state_code IS NOT NULL AND facility_name IS NOT NULL AND facility_name <> ''
),
master_sigs AS (
  SELECT DISTINCT {_upper('city')} AS cu, {_upper('state_code')} AS su, {_upper('hospital_name')} AS nu, hospital_id, hospital_name
  FROM hospitals WHERE city IS NOT NULL AND state_code IS NOT NULL AND hospital_name IS NOT NULL AND hospital_name <> ''
),
fuzzy_scored AS (
  SELECT f.cu, f.su, f.nu, m.hospital_id, m.hospital_name, {score_sql('f.nu', 'm.nu')} AS score
  FROM fuzzy_sigs f JOIN master_sigs m ON f.cu = m.cu AND f.su = m.su
),
fuzzy_links AS (
  SELECT cu, su, nu, hospital_id AS fuzzy_hospital_id
  FROM fuzzy_scored WHERE score >= 90
  QUALIFY row_number() OVER (PARTITION BY cu, su, nu ORDER BY score DESC, hospital_id) = 1
),
strict_links AS (
  SELECT cms_provider_id, min(hospital_id) AS strict_hospital_id FROM hospitals WHERE cms_provider_id IS NOT NULL GROUP BY 1
)"""


def resolve_sql(source: str, name: str, extra: str = "") -> str:
    """CTE ``name`` resolving every row of CTE ``source``."""
    extra = f", {extra}" if extra else ""
    return f"""
{name} AS (
  SELECT r._surrogate_key, r.facility_id, coalesce(s.strict_hospital_id, fl.fuzzy_hospital_id) AS hospital_id, r.cms_provider_id,
         r.facility_name, r.address_line_1, r.state_code, r.city, r.zip_code,
         CASE WHEN s.strict_hospital_id IS NOT NULL THEN 1.0 WHEN fl.fuzzy_hospital_id IS NOT NULL THEN 0.6 ELSE 0.0 END::DOUBLE AS match_confidence,
         CASE WHEN s.strict_hospital_id IS NOT NULL THEN 'cms_provider_id' WHEN fl.fuzzy_hospital_id IS NOT NULL THEN 'jaro_winkler_city_state' END AS match_method,
         CASE WHEN s.strict_hospital_id IS NOT NULL THEN 'matched_strict' WHEN fl.fuzzy_hospital_id IS NOT NULL THEN 'matched_fuzzy' ELSE 'unmatched' END AS resolution_status,
         r.safety_grade, r.infection_score, r.surgical_problems_score, r.medication_safety_score, r.hospital_acquired_infection_rate,
         r.fall_injury_rate, r.data_completeness_pct, r.created_at, r.measurement_period_start{extra}
  FROM {source} r
  LEFT JOIN strict_links s ON r.cms_provider_id = s.cms_provider_id
  LEFT JOIN fuzzy_links fl ON r.cms_provider_id IS NULL AND fl.cu = {_upper('r.city')} AND fl.su = {_upper('r.state_code')} AND fl.nu = {_upper('r.facility_name')}
)"""


RESOLVED_CURRENT = "WITH " + ",".join([STAGED_FEED, CURRENT_FEED, FUZZY_LINKS, resolve_sql("current_feed", "resolved")])

# The recorded schedule: each delivery is observed by the first run at or after its load time.
GRADE_HISTORY_CTES = "WITH " + ",".join([STAGED_FEED, FUZZY_LINKS, f"""
runs AS (SELECT DISTINCT run_at FROM load_runs WHERE run_at IS NOT NULL),
observed AS (
  SELECT d.*, (SELECT min(run_at) FROM runs WHERE run_at >= d.created_at) AS observed_at
  FROM stg_feed d WHERE d.created_at >= TIMESTAMP '2025-01-01'
),
current_at_run AS (
  SELECT * FROM observed WHERE observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY facility_id, cms_provider_id, measurement_period_start, observed_at ORDER BY created_at DESC, {TIE}) = 1
)""", resolve_sql("current_at_run", "resolved_at_run", "r.observed_at"), f"""
versions AS (
  SELECT {FEED_COLS.replace('_surrogate_key,', '_surrogate_key, hospital_id, match_confidence, match_method, resolution_status,')},
         observed_at AS version_at, observed_at AS valid_from,
         lead(observed_at) OVER (PARTITION BY _surrogate_key ORDER BY observed_at) AS valid_to
  FROM resolved_at_run
),
grades_fact AS (
  SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY _surrogate_key ORDER BY valid_from) = 1
)"""])

RESOLVED_COLS = ("_surrogate_key, facility_id, hospital_id, cms_provider_id, facility_name, address_line_1, state_code, city, zip_code, "
                 "match_confidence, match_method, resolution_status, safety_grade, infection_score, surgical_problems_score, "
                 "medication_safety_score, hospital_acquired_infection_rate, fall_injury_rate, data_completeness_pct, created_at, "
                 "measurement_period_start")

RESOLVED_FEED_SQL = RESOLVED_CURRENT + f"\nSELECT {RESOLVED_COLS} FROM resolved"

MATCH_AUDIT_SQL = RESOLVED_CURRENT + """
SELECT match_method, resolution_status, match_confidence, count(*) AS record_count,
       count(*) / sum(count(*)) OVER () AS share, count(DISTINCT hospital_id) AS hospital_count
FROM resolved GROUP BY ALL"""

GRADE_HISTORY_SQL = GRADE_HISTORY_CTES + f"\nSELECT {RESOLVED_COLS}, version_at, valid_from, valid_to FROM versions"
GRADES_FACT_SQL = GRADE_HISTORY_CTES + f"\nSELECT {RESOLVED_COLS}, version_at, valid_from, valid_to FROM grades_fact"

FIVE_METRICS = """count(*) AS hospitals_reported, avg(infection_score) AS average_infection_score,
       avg(hospital_acquired_infection_rate) AS average_hai_rate, avg(fall_injury_rate) AS average_fall_injury_rate,
       count(*) FILTER (WHERE data_completeness_pct >= 90) AS high_data_quality_hospitals"""

SAFETY_METRICS_BY_MONTH_SQL = GRADE_HISTORY_CTES + f"""
SELECT date_trunc('month', measurement_period_start)::DATE AS grade_month, {FIVE_METRICS} FROM grades_fact GROUP BY ALL"""

SAFETY_METRICS_BY_STATE_SQL = GRADE_HISTORY_CTES + f"""
SELECT state_code AS state, date_trunc('month', measurement_period_start)::DATE AS grade_month, {FIVE_METRICS} FROM grades_fact GROUP BY ALL"""

SAFETY_METRICS_BY_MATCH_SQL = GRADE_HISTORY_CTES + f"""
SELECT resolution_status, match_confidence, date_trunc('month', measurement_period_start)::DATE AS grade_month, {FIVE_METRICS}
FROM grades_fact GROUP BY ALL"""

RANK_HOSPITALS_SQL = GRADE_HISTORY_CTES + """,
kept AS (
  SELECT date_trunc('month', measurement_period_start)::DATE AS grade_month, hospital_id, safety_grade
  FROM grades_fact WHERE hospital_id IS NOT NULL AND safety_grade IS NOT NULL AND data_completeness_pct >= 90
  QUALIFY row_number() OVER (PARTITION BY hospital_id, date_trunc('month', measurement_period_start) ORDER BY valid_from, _surrogate_key) = 1
)
SELECT grade_month, hospital_id, safety_grade, (rank() OVER (PARTITION BY grade_month ORDER BY safety_grade DESC))::INT AS grade_rank FROM kept"""

FIRST_SEEN_SUMMARY_SQL = "WITH " + ",".join([STAGED_FEED, FUZZY_LINKS, f"""
first_rows AS (
  SELECT * FROM stg_feed WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _surrogate_key ORDER BY created_at, {TIE}) = 1
)""", resolve_sql("first_rows", "first_seen")]) + """
SELECT date_trunc('month', measurement_period_start)::DATE AS grade_month, resolution_status, count(*) AS hospitals_reported,
       avg(infection_score) AS average_infection_score, count(*) FILTER (WHERE data_completeness_pct >= 90) AS high_data_quality_hospitals
FROM first_seen GROUP BY ALL"""

MONTHLY_LOAD_CTES = "WITH " + ",".join([STAGED_FEED, FUZZY_LINKS, """
runs AS (SELECT DISTINCT run_at, date_trunc('month', run_at)::DATE AS m FROM load_runs WHERE run_at IS NOT NULL),
cutoffs AS (
  SELECT batch_month, max(run_at) AS cutoff FROM (
    SELECT run_at, m AS batch_month FROM runs UNION ALL SELECT run_at, (m - INTERVAL 1 MONTH)::DATE FROM runs
  ) WHERE batch_month >= DATE '2025-01-01' GROUP BY 1
),
month_rows AS (
  SELECT d.*, c.batch_month FROM stg_feed d JOIN cutoffs c ON date_trunc('month', d.created_at)::DATE = c.batch_month
  WHERE d.created_at >= TIMESTAMP '2025-01-01' AND d.created_at <= c.cutoff
  QUALIFY row_number() OVER (PARTITION BY c.batch_month, facility_id, cms_provider_id, measurement_period_start ORDER BY d.created_at DESC,""" + TIE.replace("facility_name", "d.facility_name") + """) = 1
)""", resolve_sql("month_rows", "resolved", "r.batch_month")])
MONTHLY_LOAD_SQL = MONTHLY_LOAD_CTES + f"\nSELECT {RESOLVED_COLS}, batch_month FROM resolved"

FEED_AS_OF_SQL = """
SELECT * FROM hospital_safety_grades WHERE loaded_at IS NOT NULL AND loaded_at <= TIMESTAMP '2025-09-01'
QUALIFY row_number() OVER (PARTITION BY facility_id, cms_provider_number, grade_date ORDER BY loaded_at DESC, facility_name NULLS FIRST,
  address_line_1 NULLS FIRST, state NULLS FIRST, city NULLS FIRST, zip_code NULLS FIRST, safety_grade NULLS FIRST, infection_score NULLS FIRST,
  surgical_problems_score NULLS FIRST, medication_safety_score NULLS FIRST, hospital_acquired_infection_rate NULLS FIRST,
  fall_injury_rate NULLS FIRST, data_completeness_pct NULLS FIRST) = 1"""

LATE_ARRIVALS_SQL = """
SELECT date_trunc('month', grade_date)::DATE AS grade_month, count(*) AS deliveries,
       count(*) FILTER (WHERE (year(loaded_at) * 12 + month(loaded_at)) - (year(grade_date) * 12 + month(grade_date)) > 1) AS beyond_lookback,
       count(*) FILTER (WHERE loaded_at < TIMESTAMP '2025-01-01') AS before_begin,
       max(floor(epoch_us(loaded_at - grade_date) / 86400000000.0))::BIGINT AS max_lag_days
FROM hospital_safety_grades WHERE loaded_at IS NOT NULL GROUP BY 1"""

PROFILE_BATCHES_SQL = """
SELECT batch_month, row_count, null_ccn_rate, null_infection_rate, null_completeness_rate,
       row_count - lag(row_count) OVER (ORDER BY batch_month) AS row_change
FROM (
  SELECT date_trunc('month', loaded_at)::DATE AS batch_month, count(*) AS row_count,
         avg((cms_provider_number IS NULL)::INT) AS null_ccn_rate, avg((infection_score IS NULL)::INT) AS null_infection_rate,
         avg((data_completeness_pct IS NULL)::INT) AS null_completeness_rate
  FROM hospital_safety_grades WHERE loaded_at IS NOT NULL GROUP BY 1)"""

HOSPITALS_AS_OF_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM hospitals) WHERE coalesce(updated_at, created_at) <= TIMESTAMP '2025-06-30'
QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY coalesce(updated_at, created_at) DESC, cms_provider_id NULLS FIRST,
  hospital_name NULLS FIRST, npi_number NULLS FIRST, country_code NULLS FIRST, state_code NULLS FIRST, city NULLS FIRST,
  hospital_type NULLS FIRST, teaching_status NULLS FIRST, bed_count NULLS FIRST, created_at NULLS FIRST, updated_at NULLS FIRST) = 1"""

CCN_CONFLICTS_SQL = """
SELECT cms_provider_id, count(DISTINCT hospital_id) AS hospital_count, list_sort(list_distinct(list(hospital_id))) AS hospital_ids,
       min(hospital_id) AS chosen_hospital_id
FROM hospitals WHERE cms_provider_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT hospital_id) >= 2"""

ORPHAN_REFERENCES_SQL = """
SELECT hospital_id, count(*) AS metric_rows FROM hospital_quality_metrics m
WHERE hospital_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hospitals h WHERE h.hospital_id = m.hospital_id) GROUP BY 1"""

DUPLICATE_DELIVERIES_SQL = """
SELECT facility_id, cms_provider_number, grade_date, loaded_at, copies
FROM (SELECT *, count(*) AS copies FROM hospital_safety_grades GROUP BY ALL HAVING count(*) > 1)"""

REPUBLISHED_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM hospital_safety_grades WHERE loaded_at IS NOT NULL),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY facility_id, cms_provider_number, grade_date ORDER BY loaded_at,
  facility_name NULLS FIRST, address_line_1 NULLS FIRST, state NULLS FIRST, city NULLS FIRST, zip_code NULLS FIRST, safety_grade NULLS FIRST,
  infection_score NULLS FIRST, surgical_problems_score NULLS FIRST, medication_safety_score NULLS FIRST,
  hospital_acquired_infection_rate NULLS FIRST, fall_injury_rate NULLS FIRST, data_completeness_pct NULLS FIRST) = 1)
SELECT d.facility_id, d.cms_provider_number, d.grade_date, f.loaded_at AS first_loaded_at, d.loaded_at,
       list_filter([
         CASE WHEN d.safety_grade IS DISTINCT FROM f.safety_grade THEN 'safety_grade' END,
         CASE WHEN d.infection_score IS DISTINCT FROM f.infection_score THEN 'infection_score' END,
         CASE WHEN d.surgical_problems_score IS DISTINCT FROM f.surgical_problems_score THEN 'surgical_problems_score' END,
         CASE WHEN d.medication_safety_score IS DISTINCT FROM f.medication_safety_score THEN 'medication_safety_score' END,
         CASE WHEN d.hospital_acquired_infection_rate IS DISTINCT FROM f.hospital_acquired_infection_rate THEN 'hospital_acquired_infection_rate' END,
         CASE WHEN d.fall_injury_rate IS DISTINCT FROM f.fall_injury_rate THEN 'fall_injury_rate' END,
         CASE WHEN d.data_completeness_pct IS DISTINCT FROM f.data_completeness_pct THEN 'data_completeness_pct' END], lambda x: x IS NOT NULL) AS changed_measures
FROM d JOIN f ON d.facility_id IS NOT DISTINCT FROM f.facility_id AND d.cms_provider_number IS NOT DISTINCT FROM f.cms_provider_number
           AND d.grade_date IS NOT DISTINCT FROM f.grade_date AND d.loaded_at > f.loaded_at
WHERE len(changed_measures) > 0"""

EXACT_CCN_MATCHES_SQL = "WITH " + ",".join([STAGED_FEED, CURRENT_FEED]) + """
SELECT c.facility_id, c.cms_provider_id AS cms_provider_number, c.measurement_period_start AS grade_date, c.created_at AS loaded_at, h.hospital_id
FROM current_feed c LEFT JOIN hospitals h ON c.cms_provider_id = h.cms_provider_id"""

FUZZY_MATCH_CANDIDATES_SQL = "WITH " + ",".join([STAGED_FEED, CURRENT_FEED, FUZZY_LINKS]) + f"""
SELECT c.facility_id, c.measurement_period_start AS grade_date, s.hospital_id, c.facility_name,
       arg_min(s.hospital_name, s.hospital_name) FILTER (WHERE s.score = best.score) AS hospital_name, best.score AS score
FROM current_feed c
JOIN fuzzy_scored s ON c.cms_provider_id IS NULL AND s.cu = {_upper('c.city')} AND s.su = {_upper('c.state_code')} AND s.nu = {_upper('c.facility_name')}
JOIN (SELECT cu, su, nu, hospital_id, max(score) AS score FROM fuzzy_scored GROUP BY ALL) best
  ON best.cu = s.cu AND best.su = s.su AND best.nu = s.nu AND best.hospital_id = s.hospital_id
WHERE best.score >= 90
GROUP BY c.facility_id, c.measurement_period_start, s.hospital_id, c.facility_name, best.score"""

UNMATCHED_WORKLIST_SQL = "WITH " + ",".join([STAGED_FEED, CURRENT_FEED, FUZZY_LINKS, resolve_sql("current_feed", "resolved")]) + f""",
unmatched AS (SELECT * FROM resolved WHERE resolution_status = 'unmatched'),
summary AS (
  SELECT facility_id, max(measurement_period_start) AS latest_grade_date,
         CASE WHEN bool_or(cms_provider_id IS NOT NULL) THEN 'unknown_ccn' ELSE 'no_candidate' END AS reason
  FROM unmatched GROUP BY 1
),
latest AS (
  SELECT facility_id, {_upper('city')} AS cu, {_upper('state_code')} AS su, {_upper('facility_name')} AS nu FROM unmatched
  QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY measurement_period_start DESC, cms_provider_id ASC NULLS FIRST) = 1
),
all_master AS (
  SELECT DISTINCT {_upper('city')} AS cu, {_upper('state_code')} AS su, {_upper('hospital_name')} AS nu, hospital_id
  FROM hospitals WHERE city IS NOT NULL AND state_code IS NOT NULL AND hospital_name IS NOT NULL
),
best AS (
  SELECT l.facility_id, m.hospital_id AS best_hospital_id,
         CASE WHEN l.nu = '' OR m.nu = '' THEN 0 ELSE {score_sql('l.nu', 'm.nu')} END AS best_score
  FROM latest l JOIN all_master m ON l.cu = m.cu AND l.su = m.su
  WHERE l.nu IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.facility_id ORDER BY best_score DESC, m.hospital_id) = 1
)
SELECT s.facility_id, s.latest_grade_date, s.reason, b.best_hospital_id, b.best_score
FROM summary s LEFT JOIN best b USING (facility_id)"""

FACILITY_CROSSWALK_SQL = "WITH " + ",".join([STAGED_FEED, CURRENT_FEED, FUZZY_LINKS, resolve_sql("current_feed", "resolved")]) + """
SELECT facility_id, cms_provider_id, hospital_id, resolution_status, match_method, measurement_period_start, created_at
FROM resolved
QUALIFY row_number() OVER (PARTITION BY facility_id, cms_provider_id ORDER BY measurement_period_start DESC, created_at DESC) = 1"""

HOSPITAL_HISTORY_SQL = "WITH " + ",".join([STAGED_HOSPITALS, """
runs AS (SELECT DISTINCT run_at FROM load_runs WHERE run_at IS NOT NULL),
observed AS (
  SELECT h.*, coalesce(updated_at, created_at) AS seen,
         (SELECT min(run_at) FROM runs WHERE run_at >= coalesce(h.updated_at, h.created_at)) AS observed_at
  FROM (SELECT DISTINCT * FROM stg_hospitals) h
),
current_at_run AS (
  SELECT * EXCLUDE (seen) FROM observed WHERE observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _surrogate_key, observed_at ORDER BY seen DESC, hospital_id NULLS FIRST, cms_provider_id NULLS FIRST,
    hospital_name NULLS FIRST, npi_number NULLS FIRST, country_code NULLS FIRST, state_code NULLS FIRST, city NULLS FIRST,
    hospital_type NULLS FIRST, teaching_status NULLS FIRST, bed_count NULLS FIRST, created_at NULLS FIRST, updated_at NULLS FIRST) = 1
)"""]) + """
SELECT _surrogate_key, hospital_id, cms_provider_id, hospital_name, npi_number, country_code, state_code, city, hospital_type,
       teaching_status, bed_count, created_at, updated_at, observed_at AS version_at, observed_at AS valid_from,
       lead(observed_at) OVER (PARTITION BY _surrogate_key ORDER BY observed_at) AS valid_to
FROM current_at_run"""

FACILITY_CCN_CHANGES_SQL = """
WITH pairs AS (SELECT DISTINCT facility_id, cms_provider_number, grade_date FROM hospital_safety_grades),
per AS (
  SELECT facility_id, count(DISTINCT coalesce(cms_provider_number, '') || CASE WHEN cms_provider_number IS NULL THEN 'N' ELSE 'V' END) AS ccn_count,
         list_sort(list_distinct(list(cms_provider_number) FILTER (WHERE cms_provider_number IS NOT NULL))) AS ccn_values,
         bool_or(cms_provider_number IS NULL) AS has_null_ccn
  FROM pairs GROUP BY 1
),
split AS (
  SELECT facility_id, count(*) FILTER (WHERE n >= 2) AS split_periods
  FROM (SELECT facility_id, grade_date, count(*) AS n FROM pairs GROUP BY 1, 2) GROUP BY 1
)
SELECT p.facility_id, p.ccn_count, coalesce(p.ccn_values, []) AS ccn_values, p.has_null_ccn, s.split_periods
FROM per p JOIN split s USING (facility_id) WHERE p.ccn_count >= 2"""

BENCHMARK_OVER_TIME_SQL = GRADE_HISTORY_CTES + """,
vals AS (
  SELECT hospital_id, date_trunc('month', measurement_period_start)::DATE AS grade_month, avg(infection_score) AS hospital_value
  FROM grades_fact WHERE hospital_id IS NOT NULL AND infection_score IS NOT NULL GROUP BY 1, 2
)
SELECT hospital_id, grade_month, hospital_value,
       hospital_value - lag(hospital_value) OVER (PARTITION BY hospital_id ORDER BY grade_month) AS month_change,
       avg(hospital_value) OVER (PARTITION BY grade_month) AS peer_mean,
       hospital_value - avg(hospital_value) OVER (PARTITION BY grade_month) AS gap_to_peers
FROM vals"""

CURRENT_FIRST_PARTY_SQL = """
WITH m AS (SELECT DISTINCT * FROM hospital_quality_metrics)
SELECT *, (SELECT count(DISTINCT created_at) - 1 FROM m m2 WHERE m2.metric_id = m.metric_id) AS restatements
FROM m QUALIFY row_number() OVER (PARTITION BY metric_id ORDER BY created_at DESC, hospital_id NULLS FIRST, metric_source NULLS FIRST,
  metric_category NULLS FIRST, metric_name NULLS FIRST, data_quality_flag NULLS FIRST, metric_value NULLS FIRST,
  measurement_period_start NULLS FIRST, measurement_period_end NULLS FIRST) = 1"""

NOT_NULL_FAILURES_SQL = """
SELECT model, column_name, failures, CASE WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM (
  SELECT 'hospitals' AS model, '_surrogate_key' AS column_name, 0::BIGINT AS failures
  UNION ALL SELECT 'hospitals', 'hospital_id', count(*) FILTER (WHERE hospital_id IS NULL) FROM hospitals
  UNION ALL SELECT 'hospitals', 'cms_provider_id', count(*) FILTER (WHERE cms_provider_id IS NULL) FROM hospitals
  UNION ALL SELECT 'hospitals', 'hospital_name', count(*) FILTER (WHERE hospital_name IS NULL) FROM hospitals
  UNION ALL SELECT 'hospitals', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM hospitals
  UNION ALL SELECT 'hospital_quality_metrics', '_surrogate_key', 0
  UNION ALL SELECT 'hospital_quality_metrics', 'metric_id', count(*) FILTER (WHERE metric_id IS NULL) FROM hospital_quality_metrics
  UNION ALL SELECT 'hospital_quality_metrics', 'hospital_id', count(*) FILTER (WHERE hospital_id IS NULL) FROM hospital_quality_metrics
  UNION ALL SELECT 'hospital_quality_metrics', 'metric_source', count(*) FILTER (WHERE metric_source IS NULL) FROM hospital_quality_metrics
  UNION ALL SELECT 'hospital_quality_metrics', 'metric_category', count(*) FILTER (WHERE metric_category IS NULL) FROM hospital_quality_metrics
  UNION ALL SELECT 'hospital_quality_metrics', 'metric_name', count(*) FILTER (WHERE metric_name IS NULL) FROM hospital_quality_metrics
  UNION ALL SELECT 'hospital_quality_metrics', 'metric_value', count(*) FILTER (WHERE metric_value IS NULL) FROM hospital_quality_metrics
  UNION ALL SELECT 'hospital_quality_metrics', 'created_at', count(*) FILTER (WHERE created_at IS NULL) FROM hospital_quality_metrics
  UNION ALL SELECT 'hospital_safety_grades', '_surrogate_key', 0
  UNION ALL SELECT 'hospital_safety_grades', 'facility_id', count(*) FILTER (WHERE facility_id IS NULL) FROM hospital_safety_grades
  UNION ALL SELECT 'hospital_safety_grades', 'state_code', count(*) FILTER (WHERE state IS NULL) FROM hospital_safety_grades
  UNION ALL SELECT 'hospital_safety_grades', 'data_completeness_pct', count(*) FILTER (WHERE data_completeness_pct IS NULL) FROM hospital_safety_grades
  UNION ALL SELECT 'hospital_safety_grades', 'created_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM hospital_safety_grades
  UNION ALL SELECT 'hospital_safety_grades', 'measurement_period_start', count(*) FILTER (WHERE grade_date IS NULL) FROM hospital_safety_grades
)"""

UNIFIED_METRICS_SUMMARY_SQL = GRADE_HISTORY_CTES + f""",
stg_metrics AS (
  SELECT md5(concat_ws('-', coalesce(metric_id, '__null__'), coalesce(hospital_id, '__null__'), {_ts('created_at')})) AS _surrogate_key, *
  FROM hospital_quality_metrics
),
own AS (SELECT * FROM stg_metrics QUALIFY row_number() OVER (PARTITION BY _surrogate_key ORDER BY metric_id NULLS FIRST,
  hospital_id NULLS FIRST, metric_source NULLS FIRST, metric_category NULLS FIRST, metric_name NULLS FIRST, metric_value NULLS FIRST,
  measurement_period_start NULLS FIRST, measurement_period_end NULLS FIRST, data_quality_flag NULLS FIRST, created_at NULLS FIRST) = 1),
vendor AS (
  SELECT hospital_id, measurement_period_start, unnest(['safety_grade', 'infection_score', 'surgical_problems_score',
         'medication_safety_score', 'hospital_acquired_infection_rate', 'fall_injury_rate', 'data_completeness_pct']) AS metric_name,
         unnest([safety_grade, infection_score, surgical_problems_score, medication_safety_score, hospital_acquired_infection_rate,
                 fall_injury_rate, data_completeness_pct]) AS metric_value
  FROM grades_fact
),
unified AS (
  SELECT metric_source, metric_name, hospital_id, metric_value, measurement_period_start FROM own
  UNION ALL SELECT 'LEAPFROG', metric_name, hospital_id, metric_value, measurement_period_start FROM vendor
)
SELECT metric_source, metric_name, date_trunc('quarter', measurement_period_start)::DATE AS quarter, count(*) AS row_count,
       count(DISTINCT hospital_id) AS hospitals, count(*) FILTER (WHERE metric_value IS NULL) AS null_values, avg(metric_value) AS mean_value
FROM unified GROUP BY ALL"""

SAFETY_METRICS_ROLLUP_SQL = GRADE_HISTORY_CTES + f"""
SELECT grain, period_start, {FIVE_METRICS} FROM (
  SELECT 'month' AS grain, date_trunc('month', measurement_period_start)::DATE AS period_start, * FROM grades_fact
  UNION ALL SELECT 'quarter', date_trunc('quarter', measurement_period_start)::DATE, * FROM grades_fact
  UNION ALL SELECT 'year', date_trunc('year', measurement_period_start)::DATE, * FROM grades_fact
) GROUP BY grain, period_start"""

SAFETY_METRICS_BY_CITY_SQL = GRADE_HISTORY_CTES + f"""
SELECT city, state_code AS state, {FIVE_METRICS} FROM grades_fact GROUP BY 1, 2"""

SAFETY_METRICS_BY_GRADE_SQL = GRADE_HISTORY_CTES + f"""
SELECT safety_grade, {FIVE_METRICS} FROM grades_fact GROUP BY 1"""

SEVEN_MEASURES = """count(*) AS hospitals_reported, avg(infection_score) AS avg_infection_score,
       avg(surgical_problems_score) AS avg_surgical_problems_score, avg(medication_safety_score) AS avg_medication_safety_score,
       avg(hospital_acquired_infection_rate) AS avg_hai_rate, avg(fall_injury_rate) AS avg_fall_injury_rate,
       avg(data_completeness_pct) AS avg_data_completeness_pct"""

TOTALLED_MEASURES = ("infection_score", "surgical_problems_score", "medication_safety_score", "hospital_acquired_infection_rate", "fall_injury_rate",
                     "data_completeness_pct")
SAFETY_METRIC_TOTALS_SQL = GRADE_HISTORY_CTES + f"""
SELECT date_trunc('month', measurement_period_start)::DATE AS grade_month, state_code, city, safety_grade, resolution_status, match_confidence,
       count(*) AS records, count(*) FILTER (WHERE data_completeness_pct >= 90) AS high_quality_records,
       {", ".join(f"coalesce(sum({m}), 0) AS {m}_sum, count({m}) AS {m}_count" for m in TOTALLED_MEASURES)}
FROM grades_fact GROUP BY 1, 2, 3, 4, 5, 6"""

SAFETY_MEASURES_BY_HOSPITAL_SQL = GRADE_HISTORY_CTES + f"\nSELECT hospital_id, {SEVEN_MEASURES} FROM grades_fact GROUP BY 1"
SAFETY_MEASURES_BY_FACILITY_SQL = GRADE_HISTORY_CTES + f"\nSELECT facility_id, {SEVEN_MEASURES} FROM grades_fact GROUP BY 1"

LATEST_HOSPITAL = """
latest_hospital AS (
  SELECT * FROM (SELECT DISTINCT * FROM hospitals)
  QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY coalesce(updated_at, created_at) DESC, cms_provider_id NULLS FIRST,
    hospital_name NULLS FIRST, npi_number NULLS FIRST, country_code NULLS FIRST, state_code NULLS FIRST, city NULLS FIRST,
    hospital_type NULLS FIRST, teaching_status NULLS FIRST, bed_count NULLS FIRST, created_at NULLS FIRST, updated_at NULLS FIRST) = 1
)"""

GRADES_WITH_HOSPITAL_SQL = GRADE_HISTORY_CTES + "," + LATEST_HOSPITAL + """
SELECT g._surrogate_key, g.hospital_id, g.measurement_period_start, g.safety_grade, g.infection_score, g.data_completeness_pct,
       g.resolution_status, h.hospital_name, h.state_code AS hospital_state, h.hospital_type, h.teaching_status, h.bed_count
FROM grades_fact g LEFT JOIN latest_hospital h ON g.hospital_id = h.hospital_id"""

STATE_MONTH_SCORECARD_SQL = GRADE_HISTORY_CTES + "," + LATEST_HOSPITAL + """
SELECT h.state_code AS hospital_state,
       CASE WHEN h.bed_count IS NULL OR h.bed_count < 0 THEN NULL WHEN h.bed_count < 100 THEN 'small' WHEN h.bed_count < 400 THEN 'medium' ELSE 'large' END AS size_category,
       date_trunc('month', g.measurement_period_start)::DATE AS grade_month, count(*) AS hospitals_reported,
       count(DISTINCT g.hospital_id) AS distinct_hospitals, avg(g.infection_score) AS average_infection_score,
       count(*) FILTER (WHERE g.data_completeness_pct >= 90) AS high_data_quality_hospitals
FROM grades_fact g LEFT JOIN latest_hospital h ON g.hospital_id = h.hospital_id GROUP BY 1, 2, 3"""

HOSPITAL_LATEST_GRADE_SQL = GRADE_HISTORY_CTES + """
SELECT hospital_id, facility_id, measurement_period_start, safety_grade, infection_score, data_completeness_pct, resolution_status
FROM grades_fact WHERE hospital_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hospital_id ORDER BY measurement_period_start DESC, valid_from, _surrogate_key) = 1"""

HOSPITALS_WITHOUT_GRADES_SQL = GRADE_HISTORY_CTES + "," + LATEST_HOSPITAL + """
SELECT hospital_id, country_code, state_code FROM latest_hospital
WHERE hospital_id NOT IN (SELECT hospital_id FROM grades_fact WHERE hospital_id IS NOT NULL)"""

FROZEN_MATCH_DRIFT_SQL = GRADE_HISTORY_CTES + """
SELECT f._surrogate_key, f.facility_id, f.hospital_id AS first_hospital_id, f.resolution_status AS first_status,
       l.hospital_id AS latest_hospital_id, l.resolution_status AS latest_status, l.valid_from AS latest_valid_from
FROM (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY _surrogate_key ORDER BY valid_from) = 1) f
JOIN (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY _surrogate_key ORDER BY valid_from DESC) = 1) l USING (_surrogate_key)
WHERE f.valid_from <> l.valid_from
  AND (f.hospital_id IS DISTINCT FROM l.hospital_id OR f.resolution_status IS DISTINCT FROM l.resolution_status)"""

GRADES_AS_OF_SQL = GRADE_HISTORY_CTES + f"""
SELECT {RESOLVED_COLS}, version_at, valid_from, valid_to FROM versions
WHERE valid_from <= TIMESTAMP '2025-06-01' AND (valid_to IS NULL OR valid_to > TIMESTAMP '2025-06-01')"""

FUZZY_BLOCK_SIZES_SQL = "WITH " + ",".join([STAGED_FEED, CURRENT_FEED]) + f"""
SELECT f.cu AS city_upper, f.su AS state_upper, f.n AS feed_rows, m.n AS master_rows, f.n * m.n AS candidate_pairs
FROM (SELECT {_upper('city')} AS cu, {_upper('state_code')} AS su, count(*) AS n FROM current_feed
      WHERE cms_provider_id IS NULL AND city IS NOT NULL AND state_code IS NOT NULL GROUP BY 1, 2) f
JOIN (SELECT {_upper('city')} AS cu, {_upper('state_code')} AS su, count(*) AS n FROM hospitals
      WHERE city IS NOT NULL AND state_code IS NOT NULL GROUP BY 1, 2) m USING (cu, su)"""

QUALITY_FLAG_LIST = "('COMPLETE', 'INCOMPLETE', 'ESTIMATED', 'UNKNOWN')"

ACCEPTED_VALUES_FAILURES_SQL = RESOLVED_CURRENT + f"""
SELECT 'hospital_quality_metrics' AS model, 'data_quality_flag' AS column_name, data_quality_flag AS failing_value, count(*) AS failures
FROM hospital_quality_metrics WHERE data_quality_flag IS NOT NULL AND data_quality_flag NOT IN {QUALITY_FLAG_LIST} GROUP BY 3
UNION ALL
SELECT 'resolved_feed', 'resolution_status', resolution_status, count(*) FROM resolved
WHERE resolution_status NOT IN ('matched_strict', 'matched_fuzzy', 'unmatched') GROUP BY 3
UNION ALL
SELECT 'resolved_feed', 'match_method', match_method, count(*) FROM resolved
WHERE match_method IS NOT NULL AND match_method NOT IN ('cms_provider_id', 'jaro_winkler_city_state') GROUP BY 3"""

UNIQUE_FAILURES_SQL = "WITH " + ",".join([STAGED_FEED, STAGED_HOSPITALS, f"""
stg_metrics AS (
  SELECT md5(concat_ws('-', coalesce(metric_id, '__null__'), coalesce(hospital_id, '__null__'), {_ts('created_at')})) AS _surrogate_key
  FROM hospital_quality_metrics
)"""]) + """
SELECT 'hospitals' AS model, '_surrogate_key' AS column_name, _surrogate_key AS repeated_value, count(*) AS occurrences FROM stg_hospitals GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'hospitals', 'hospital_id', hospital_id, count(*) FROM stg_hospitals WHERE hospital_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'hospital_quality_metrics', '_surrogate_key', _surrogate_key, count(*) FROM stg_metrics GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'hospital_safety_grades', '_surrogate_key', _surrogate_key, count(*) FROM stg_feed GROUP BY 3 HAVING count(*) > 1"""

ENRICH_HOSPITALS_SQL = """
SELECT hospital_id, cms_provider_id, created_at, updated_at, bed_count, teaching_status,
       CASE WHEN bed_count IS NULL OR bed_count < 0 THEN NULL WHEN bed_count < 100 THEN 'small' WHEN bed_count < 400 THEN 'medium' ELSE 'large' END AS hospital_size_category,
       CASE WHEN teaching_status IS NULL THEN NULL ELSE lower(trim(teaching_status)) IN ('teaching', 'minor teaching') END AS teaching_flag
FROM hospitals"""

INVALID_SAFETY_GRADES_SQL = f"""
SELECT facility_id, cms_provider_number, grade_date, loaded_at, safety_grade AS raw_safety_grade FROM hospital_safety_grades
WHERE safety_grade IS NOT NULL AND NOT regexp_matches(trim(safety_grade), '{DECIMAL}')"""

NEGATIVE_BED_COUNTS_SQL = """
SELECT hospital_id, cms_provider_id, created_at, updated_at, bed_count FROM hospitals WHERE bed_count < 0"""

FLAG_COMPLETENESS_SQL = """
SELECT facility_id, cms_provider_number, grade_date, loaded_at, data_completeness_pct,
       CASE WHEN data_completeness_pct IS NULL THEN 'UNKNOWN' WHEN data_completeness_pct >= 90 THEN 'COMPLETE' ELSE 'INCOMPLETE' END AS data_completeness_flag
FROM hospital_safety_grades"""

SOURCE_FRESHNESS_SQL = """
SELECT source_name, max_loaded_at, epoch_us(TIMESTAMP '2026-01-31' - max_loaded_at) / 3600000000.0 AS age_hours,
       CASE WHEN max_loaded_at IS NULL OR epoch_us(TIMESTAMP '2026-01-31' - max_loaded_at) / 3600000000.0 > 24 THEN 'warn' ELSE 'pass' END AS status
FROM (
  SELECT 'hospitals' AS source_name, max(created_at) FILTER (WHERE created_at <= TIMESTAMP '2026-01-31') AS max_loaded_at FROM hospitals
  UNION ALL SELECT 'hospital_quality_metrics', max(created_at) FILTER (WHERE created_at <= TIMESTAMP '2026-01-31') FROM hospital_quality_metrics
  UNION ALL SELECT 'hospital_safety_grades', max(loaded_at) FILTER (WHERE loaded_at <= TIMESTAMP '2026-01-31') FROM hospital_safety_grades
)"""

STAGE_HOSPITALS_SQL = "WITH " + STAGED_HOSPITALS + "\nSELECT * FROM stg_hospitals"
HOSPITAL_DIMENSION_SQL = STAGE_HOSPITALS_SQL

STAGE_SAFETY_GRADES_SQL = "WITH " + STAGED_FEED + "\nSELECT * FROM stg_feed"

STAGE_QUALITY_METRICS_SQL = f"""
SELECT md5(concat_ws('-', coalesce(metric_id, '__null__'), coalesce(hospital_id, '__null__'), {_ts('created_at')})) AS _surrogate_key, *
FROM hospital_quality_metrics"""

GRADE_HISTORY_BACKFILL_SQL = "WITH " + ",".join([STAGED_FEED, FUZZY_LINKS, f"""
deliveries AS (
  SELECT * FROM stg_feed WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _surrogate_key, created_at ORDER BY {TIE}) = 1
)""", resolve_sql("deliveries", "resolved")]) + f"""
SELECT {RESOLVED_COLS}, created_at AS version_at, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY _surrogate_key ORDER BY created_at) AS valid_to
FROM resolved"""

STREAM_FEED_INGEST_SQL = GRADE_HISTORY_BACKFILL_SQL

MEASURE_NAMES = ("['safety_grade', 'infection_score', 'surgical_problems_score', 'medication_safety_score', "
                 "'hospital_acquired_infection_rate', 'fall_injury_rate', 'data_completeness_pct']")
MEASURE_VALUES = ("[safety_grade, infection_score, surgical_problems_score, medication_safety_score, "
                  "hospital_acquired_infection_rate, fall_injury_rate, data_completeness_pct]")


def _long_rows(source: str, extra: str = "") -> str:
    """Seven long rows per row of CTE ``source``, columns as the long vendor metrics."""
    extra = f", {extra}" if extra else ""
    return f"""
SELECT md5(concat_ws('-', coalesce(facility_id, '__null__'), coalesce(cms_provider_id, '__null__'), {_ts('measurement_period_start')}, metric_name)) AS _surrogate_key,
       md5(concat_ws('-', coalesce(facility_id, '__null__'), coalesce(cms_provider_id, '__null__'), {_ts('measurement_period_start')}, metric_name)) AS metric_id,
       facility_id, hospital_id, cms_provider_id, facility_name, address_line_1, state_code, city, zip_code, match_confidence,
       CASE match_confidence WHEN 1.0 THEN '1.0' WHEN 0.6 THEN '0.6' ELSE '0.0' END AS data_quality_flag,
       match_method, resolution_status, 'LEAPFROG' AS metric_source, 'PATIENT_SAFETY' AS metric_category, metric_name, metric_value,
       created_at, measurement_period_start{extra}
FROM (SELECT *, unnest({MEASURE_NAMES}) AS metric_name, unnest({MEASURE_VALUES}) AS metric_value FROM {source})"""


VENDOR_LONG_METRICS_SQL = RESOLVED_CURRENT + _long_rows("resolved")
LONG_METRICS_BY_MONTH_SQL = MONTHLY_LOAD_CTES + _long_rows("resolved", "batch_month")
METRIC_HISTORY_SQL = GRADE_HISTORY_CTES + _long_rows("versions", "version_at, valid_from, valid_to")

UNIFIED_FACT_CTES = GRADE_HISTORY_CTES + f""",
stg_metrics AS (
  SELECT md5(concat_ws('-', coalesce(metric_id, '__null__'), coalesce(hospital_id, '__null__'), {_ts('created_at')})) AS _surrogate_key, *
  FROM hospital_quality_metrics
),
own AS (SELECT * FROM stg_metrics QUALIFY row_number() OVER (PARTITION BY _surrogate_key ORDER BY metric_id NULLS FIRST,
  hospital_id NULLS FIRST, metric_source NULLS FIRST, metric_category NULLS FIRST, metric_name NULLS FIRST, metric_value NULLS FIRST,
  measurement_period_start NULLS FIRST, measurement_period_end NULLS FIRST, data_quality_flag NULLS FIRST, created_at NULLS FIRST) = 1),
vendor_long AS ({_long_rows("grades_fact")}),
unified AS (
  SELECT _surrogate_key, metric_id, hospital_id, metric_source, metric_category, metric_name, metric_value, measurement_period_start,
         measurement_period_end, data_quality_flag, created_at FROM own
  UNION ALL
  SELECT _surrogate_key, metric_id, hospital_id, metric_source, metric_category, metric_name, metric_value, measurement_period_start,
         NULL::TIMESTAMP, data_quality_flag, created_at FROM vendor_long
)"""

UNIFIED_QUALITY_FACT_SQL = UNIFIED_FACT_CTES + "\nSELECT * FROM unified"

COMPARE_SOURCES_CTE = """,
side AS (
  SELECT hospital_id, metric_name, date_trunc('quarter', measurement_period_start)::DATE AS quarter,
         avg(metric_value) FILTER (WHERE metric_source = 'LEAPFROG') AS leapfrog_value,
         avg(metric_value) FILTER (WHERE metric_source = 'INTERNAL') AS internal_value,
         avg(metric_value) FILTER (WHERE metric_source = 'CMS') AS cms_value,
         avg(metric_value) FILTER (WHERE metric_source = 'SURVEY') AS survey_value
  FROM unified WHERE hospital_id IS NOT NULL AND metric_source IN ('LEAPFROG', 'INTERNAL', 'CMS', 'SURVEY')
  GROUP BY 1, 2, 3
)"""

COMPARE_SOURCES_SQL = UNIFIED_FACT_CTES + COMPARE_SOURCES_CTE + "\nSELECT * FROM side"

SOURCE_AGREEMENT_SQL = UNIFIED_FACT_CTES + COMPARE_SOURCES_CTE + """,
pairs AS (
  SELECT metric_name, quarter, leapfrog_value - (
           coalesce(internal_value, 0) + coalesce(cms_value, 0) + coalesce(survey_value, 0)) /
           nullif((internal_value IS NOT NULL)::INT + (cms_value IS NOT NULL)::INT + (survey_value IS NOT NULL)::INT, 0) AS diff
  FROM side
)
SELECT metric_name, quarter, count(*) AS hospitals, avg(abs(diff)) AS mean_abs_diff, avg(diff) AS mean_diff, max(abs(diff)) AS max_abs_diff
FROM pairs WHERE diff IS NOT NULL GROUP BY 1, 2"""

STREAM_QUALITY_METRICS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM hospital_quality_metrics)
QUALIFY row_number() OVER (PARTITION BY metric_id ORDER BY created_at DESC, hospital_id NULLS FIRST, metric_source NULLS FIRST,
  metric_category NULLS FIRST, metric_name NULLS FIRST, data_quality_flag NULLS FIRST, metric_value NULLS FIRST,
  measurement_period_start NULLS FIRST, measurement_period_end NULLS FIRST) = 1"""

STREAM_STATUS_COUNTS_SQL = "WITH " + ",".join([STAGED_FEED, FUZZY_LINKS, """
deliveries AS (SELECT DISTINCT * FROM stg_feed WHERE created_at IS NOT NULL)""", resolve_sql("deliveries", "resolved")]) + """
SELECT date_trunc('month', created_at)::DATE AS load_month, resolution_status, count(*) AS deliveries FROM resolved GROUP BY 1, 2"""

RESOLUTION_BACKFILL_SQL = "WITH " + ",".join([STAGED_FEED, FUZZY_LINKS, """
month_rows AS (
  SELECT *, date_trunc('month', created_at)::DATE AS batch_month FROM stg_feed
  WHERE created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2026-01-01'
  QUALIFY row_number() OVER (PARTITION BY date_trunc('month', created_at), facility_id, cms_provider_id, measurement_period_start
                             ORDER BY created_at DESC, """ + TIE + """) = 1
)""", resolve_sql("month_rows", "resolved", "r.batch_month")]) + f"\nSELECT {RESOLVED_COLS}, batch_month FROM resolved"
MONTHLY_LOAD_SQL = MONTHLY_LOAD_CTES + f"\nSELECT {RESOLVED_COLS}, batch_month FROM resolved"

QUALITY_REPORT_SQL = "WITH " + ",".join([STAGED_FEED, CURRENT_FEED, FUZZY_LINKS, resolve_sql("current_feed", "resolved"), STAGED_HOSPITALS, f"""
stg_metrics AS (
  SELECT md5(concat_ws('-', coalesce(metric_id, '__null__'), coalesce(hospital_id, '__null__'), {_ts('created_at')})) AS _surrogate_key, *
  FROM hospital_quality_metrics
),
counts AS (
  SELECT 'not_null:' || model || '.' || column_name AS check_name, failures FROM ({NOT_NULL_FAILURES_SQL})
  UNION ALL SELECT 'range:hospitals.bed_count', count(*) FILTER (WHERE bed_count < 0) FROM hospitals
  UNION ALL SELECT 'accepted_values:hospital_quality_metrics.data_quality_flag',
    count(*) FILTER (WHERE data_quality_flag IS NOT NULL AND data_quality_flag NOT IN {QUALITY_FLAG_LIST}) FROM hospital_quality_metrics
  UNION ALL SELECT 'accepted_values:resolved_feed.resolution_status',
    count(*) FILTER (WHERE resolution_status NOT IN ('matched_strict', 'matched_fuzzy', 'unmatched')) FROM resolved
  UNION ALL SELECT 'accepted_values:resolved_feed.match_method',
    count(*) FILTER (WHERE match_method IS NOT NULL AND match_method NOT IN ('cms_provider_id', 'jaro_winkler_city_state')) FROM resolved
  UNION ALL SELECT 'unique:hospitals._surrogate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_hospitals GROUP BY _surrogate_key HAVING count(*) > 1)
  UNION ALL SELECT 'unique:hospitals.hospital_id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_hospitals WHERE hospital_id IS NOT NULL GROUP BY hospital_id HAVING count(*) > 1)
  UNION ALL SELECT 'unique:hospital_quality_metrics._surrogate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_metrics GROUP BY _surrogate_key HAVING count(*) > 1)
  UNION ALL SELECT 'unique:hospital_safety_grades._surrogate_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM stg_feed GROUP BY _surrogate_key HAVING count(*) > 1)
  UNION ALL SELECT 'relationship:hospital_quality_metrics.hospital_id', count(*) FROM hospital_quality_metrics m
    WHERE hospital_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM hospitals h WHERE h.hospital_id = m.hospital_id)
)"""]) + """
SELECT check_name, failures::BIGINT AS failures, CASE WHEN failures > 0 THEN 'warn' ELSE 'pass' END AS status FROM counts"""
