"""Column expressions shared by the jobs: row keys, casts, calendar buckets, name similarity."""

from .calendar import clock_time, month_start, period_start, quarter_start, seconds_between
from .casting import is_decimal_text, lenient_double, strict_double, strip_blanks
from .keys import NULL_TEXT, TIMESTAMP_TEXT, surrogate_key
from .similarity import char_histogram, jaro_winkler, jaro_winkler_col, may_reach, min_length_ratio, similarity_score

__all__ = [
    "clock_time",
    "seconds_between",
    "char_histogram",
    "may_reach",
    "NULL_TEXT",
    "TIMESTAMP_TEXT",
    "is_decimal_text",
    "jaro_winkler",
    "jaro_winkler_col",
    "lenient_double",
    "min_length_ratio",
    "month_start",
    "period_start",
    "quarter_start",
    "similarity_score",
    "strict_double",
    "strip_blanks",
    "surrogate_key",
]
