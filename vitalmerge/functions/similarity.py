"""Jaro-Winkler name similarity, scored in Arrow batches.

Spark has no Jaro-Winkler built-in, so the score runs as a pandas UDF over a column of
candidate pairs; everything around it (blocking, pruning, picking the best candidate) stays in
Spark. The definition follows Jaro (1989) and Winkler (1990) over characters (code points):

* characters match when equal and at most ``max(0, max(len1, len2) // 2 - 1)`` apart, each
  character of the second string used once, scanning the first string left to right;
* ``t`` is half the number of matched characters that are out of order, rounded down;
* ``jaro = (m/len1 + m/len2 + (m - t)/m) / 3``, or 0 when nothing matches;
* when ``jaro > 0.7`` add ``0.1 * p * (1 - jaro)``, ``p`` the common prefix length up to 4.

Empty strings score 0 and NULL scores NULL.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX_WEIGHT = 0.1
PREFIX_LIMIT = 4
BOOST_THRESHOLD = 0.7


def jaro_winkler(a: str | None, b: str | None) -> float | None:
    """Jaro-Winkler similarity of two strings, in [0, 1]."""
    if a is None or b is None:
        return None
    len_a, len_b = len(a), len(b)
    if len_a == 0 or len_b == 0:
        return 0.0
    if a == b:
        return 1.0
    window = max(0, max(len_a, len_b) // 2 - 1)
    used = bytearray(len_b)
    matched_a = []
    for i, ch in enumerate(a):
        lo = i - window if i > window else 0
        hi = i + window + 1
        if hi > len_b:
            hi = len_b
        j = b.find(ch, lo, hi)
        while j != -1 and used[j]:
            j = b.find(ch, j + 1, hi)
        if j != -1:
            used[j] = 1
            matched_a.append(ch)
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(len_b) if used[j]]
    t = sum(1 for x, y in zip(matched_a, matched_b) if x != y) // 2
    jaro = (m / len_a + m / len_b + (m - t) / m) / 3.0
    if jaro > BOOST_THRESHOLD:
        p = 0
        for x, y in zip(a[:PREFIX_LIMIT], b[:PREFIX_LIMIT]):
            if x != y:
                break
            p += 1
        jaro += PREFIX_WEIGHT * p * (1.0 - jaro)
    return jaro


def _score_series(left: pd.Series, right: pd.Series) -> pd.Series:
    return pd.Series([jaro_winkler(a, b) for a, b in zip(left, right)], dtype="float64")


# Ship the scorer to Python workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_jaro_winkler_udf = F.pandas_udf(_score_series, T.DoubleType()).asNondeterministic()


def jaro_winkler_col(left: Column, right: Column) -> Column:
    """Jaro-Winkler similarity of two string columns (Arrow-batched).

    Marked non-deterministic only so that Catalyst evaluates it once per row instead of
    duplicating it into a later filter; the value itself is a pure function of the inputs.
    """
    return _jaro_winkler_udf(left, right)


def similarity_score(similarity: Column) -> Column:
    """Similarity on a 0-100 integer scale, rounded down (a near miss never rounds up into a match)."""
    return F.floor(similarity * F.lit(100.0) + F.lit(1e-9)).cast("long")


def _jaro_needed(threshold: int) -> float:
    """Smallest Jaro similarity from which the prefix boost can still reach ``threshold/100``."""
    target = threshold / 100.0
    return min(target, max(BOOST_THRESHOLD, (target - 0.4) / 0.6))


# Letter buckets of the shared-character bound: A..Z, the blank, and everything else.
HISTOGRAM_LETTERS = [chr(c) for c in range(ord("A"), ord("Z") + 1)] + [" "]


def char_histogram(name: Column) -> Column:
    """Counts of each bucket's characters in an (upper-cased) name, as ``array<int>``."""
    counts = [F.length(name) - F.length(F.replace(name, F.lit(ch), F.lit(""))) for ch in HISTOGRAM_LETTERS]
    other = F.length(name) - sum(counts[1:], counts[0])
    return F.array(*counts, other)


def may_reach(threshold: int, left: Column, right: Column, left_hist: Column, right_hist: Column) -> Column:
    """A necessary condition for a pair to score at least ``threshold``, checked in the JVM.

    Jaro matches pair equal characters one to one, so the number of matches ``m`` is at most the
    sum over buckets of the smaller count, and ``jaro <= (m/len1 + m/len2 + 1) / 3``. A pair is
    kept only if that bound reaches the Jaro the threshold needs, so no pair that could match is
    dropped, while most pairs of different names never reach the Python scorer.
    """
    need = 3.0 * _jaro_needed(threshold) - 1.0
    # Written out element by element so whole-stage code generation compiles it.
    terms = [F.least(left_hist[i], right_hist[i]) for i in range(len(HISTOGRAM_LETTERS) + 1)]
    shared = sum(terms[1:], terms[0])
    la, lb = F.length(left), F.length(right)
    return shared * (la + lb) >= F.lit(need) * la * lb


def min_length_ratio(threshold: int) -> float:
    """Smallest ``min(len)/max(len)`` that can still reach ``threshold``.

    The prefix boost adds at most ``0.4 * (1 - jaro)`` and only above Jaro 0.7, so reaching
    ``threshold/100`` needs Jaro of at least ``min(T, max(0.7, (T - 0.4) / 0.6))``; Jaro is at
    most ``(2 + min/max) / 3``. Used to prune candidate pairs before scoring; it never drops a
    pair that could match.
    """
    return max(0.0, 3.0 * _jaro_needed(threshold) - 2.0)
