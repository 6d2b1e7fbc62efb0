"""The hospital-quality data model: column lists, labels and load settings used by every job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import types as T

# Incremental loads start here; deliveries loaded earlier are history the loads never pick up.
LOAD_BEGIN = datetime(2025, 1, 1)
# Each recurring run also reloads this many previous months (late arrivals).
LOOKBACK_MONTHS = 1

# Facility details carried from the vendor feed.
FACILITY_DETAILS = ["facility_name", "address_line_1", "state_code", "city", "zip_code"]
# The seven safety measures of the vendor feed, in published order.
MEASURES = [
    "safety_grade",
    "infection_score",
    "surgical_problems_score",
    "medication_safety_score",
    "hospital_acquired_infection_rate",
    "fall_injury_rate",
    "data_completeness_pct",
]
# Key columns of each staged table, in key order.
HOSPITAL_KEY = ["hospital_id", "cms_provider_id", "created_at"]
METRIC_KEY = ["metric_id", "hospital_id", "created_at"]
FEED_KEY = ["facility_id", "cms_provider_id", "measurement_period_start"]
RAW_FEED_KEY = ["facility_id", "cms_provider_number", "grade_date"]

# Match labels: confidence, method and status of each outcome of entity resolution.
STRICT = (1.0, "cms_provider_id", "matched_strict")
FUZZY = (0.6, "jaro_winkler_city_state", "matched_fuzzy")
UNMATCHED = (0.0, None, "unmatched")
RESOLUTION_STATUSES = ["matched_strict", "matched_fuzzy", "unmatched"]
MATCH_METHODS = ["cms_provider_id", "jaro_winkler_city_state"]
FUZZY_THRESHOLD = 90

# Tags of vendor rows in the long metric table.
VENDOR_SOURCE = "LEAPFROG"
VENDOR_CATEGORY = "PATIENT_SAFETY"
# First-party sources compared with the vendor, and the accepted first-party quality flags.
FIRST_PARTY_SOURCES = ["INTERNAL", "CMS", "SURVEY"]
QUALITY_FLAGS = ["COMPLETE", "INCOMPLETE", "ESTIMATED", "UNKNOWN"]

# Completeness at or above this is "high data quality"; hospital size bounds (lower inclusive).
COMPLETENESS_THRESHOLD = 90.0
SIZE_BOUNDS = (100, 400)

S, D, L, TS, DT = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType(), T.DateType()


def schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STAGED_HOSPITALS = schema(
    ("_surrogate_key", S), ("hospital_id", S), ("cms_provider_id", S), ("hospital_name", S),
    ("npi_number", S), ("country_code", S), ("state_code", S), ("city", S), ("hospital_type", S),
    ("teaching_status", S), ("bed_count", L), ("created_at", TS), ("updated_at", TS),
)
STAGED_METRICS = schema(
    ("_surrogate_key", S), ("metric_id", S), ("hospital_id", S), ("metric_source", S),
    ("metric_category", S), ("metric_name", S), ("data_quality_flag", S), ("metric_value", D),
    ("created_at", TS), ("measurement_period_start", TS), ("measurement_period_end", TS),
)
RESOLVED_FEED = schema(
    ("_surrogate_key", S), ("facility_id", S), ("hospital_id", S), ("cms_provider_id", S),
    ("facility_name", S), ("address_line_1", S), ("state_code", S), ("city", S), ("zip_code", S),
    ("match_confidence", D), ("match_method", S), ("resolution_status", S),
    *[(m, D) for m in MEASURES],
    ("created_at", TS), ("measurement_period_start", TS),
)
GRADES_FACT = schema(*[(f.name, f.dataType) for f in RESOLVED_FEED.fields], ("version_at", TS), ("valid_from", TS), ("valid_to", TS))
UNIFIED_FACT = schema(
    ("_surrogate_key", S), ("metric_id", S), ("hospital_id", S), ("metric_source", S),
    ("metric_category", S), ("metric_name", S), ("metric_value", D), ("measurement_period_start", TS),
    ("measurement_period_end", TS), ("data_quality_flag", S), ("created_at", TS),
)
HOSPITAL_DIMENSION = STAGED_HOSPITALS

RESOLVED_COLUMNS = RESOLVED_FEED.names
