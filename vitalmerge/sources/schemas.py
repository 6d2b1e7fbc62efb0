"""Declared raw schemas of the four source tables.

Readers always pass these schemas so that a drifted file fails loudly instead of being
silently re-inferred, and so that streaming readers (which require a schema) share them.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HOSPITALS = _schema(
    ("hospital_id", S),
    ("cms_provider_id", S),
    ("hospital_name", S),
    ("npi_number", S),
    ("country_code", S),
    ("state_code", S),
    ("city", S),
    ("hospital_type", S),
    ("teaching_status", S),
    ("bed_count", L),
    ("created_at", TS),
    ("updated_at", TS),
)

SAFETY_GRADES = _schema(
    ("facility_id", S),
    ("cms_provider_number", S),
    ("facility_name", S),
    ("address_line_1", S),
    ("state", S),
    ("city", S),
    ("zip_code", S),
    ("safety_grade", S),
    ("infection_score", D),
    ("surgical_problems_score", D),
    ("medication_safety_score", D),
    ("hospital_acquired_infection_rate", D),
    ("fall_injury_rate", D),
    ("data_completeness_pct", D),
    ("loaded_at", TS),
    ("grade_date", TS),
)

QUALITY_METRICS = _schema(
    ("metric_id", S),
    ("hospital_id", S),
    ("metric_source", S),
    ("metric_category", S),
    ("metric_name", S),
    ("data_quality_flag", S),
    ("metric_value", D),
    ("created_at", TS),
    ("measurement_period_start", TS),
    ("measurement_period_end", TS),
)

LOAD_RUNS = _schema(
    ("run_id", L),
    ("run_at", TS),
    ("run_kind", S),
)

RAW_SCHEMAS = {
    "hospitals": HOSPITALS,
    "hospital_safety_grades": SAFETY_GRADES,
    "hospital_quality_metrics": QUALITY_METRICS,
    "load_runs": LOAD_RUNS,
}
