"""Long vendor metrics, the unified union, the completeness metric and lenient grades."""

import datetime as dt

from pyspark.sql import functions as F

from vitalmerge.functions import lenient_double
from vitalmerge.operators.metrics import query_metrics
from vitalmerge.plans.reports import SAFETY_METRICS

T = dt.datetime


def test_high_data_quality_counts_at_least_ninety(spark):
    df = spark.createDataFrame([(89.9,), (90.0,), (100.0,), (None,)], "data_completeness_pct double")
    out = query_metrics(df, [SAFETY_METRICS["high_data_quality_hospitals"], SAFETY_METRICS["hospitals_reported"]]).first()
    assert (out.high_data_quality_hospitals, out.hospitals_reported) == (2, 4)


def test_lenient_grade(spark):
    df = spark.createDataFrame([("A",), (" 4",), ("3.0",), ("",), (None,), ("3 ",), ("NaN",), ("1e5",)], "g string")
    assert [r.v for r in df.select(lenient_double(F.col("g")).alias("v")).collect()] == [None, 4.0, 3.0, None, None, 3.0, None, None]
