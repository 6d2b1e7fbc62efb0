"""Grades read leniently: any white space around a number is ignored, other text is NULL."""

from vitalmerge.functions import lenient_double
from pyspark.sql import functions as F


def test_unicode_white_space_around_numbers(spark):
    texts = ["4.5", "\u00a04.5", "4.5\u2028", "\u00854.5\u0085", "4.5\n", "A", "", "4.5 B", None]  # made up for the test
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_double(F.col("t"))).collect()
    assert [r[0] for r in rows] == [4.5] * 5 + [None] * 4
