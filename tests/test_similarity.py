"""Jaro-Winkler vectors, the 0-100 score and the pruning bounds."""

import math
import random

import pytest
from pyspark.sql import functions as F

from vitalmerge.functions import char_histogram, jaro_winkler, jaro_winkler_col, may_reach, min_length_ratio, similarity_score

VECTORS = [
    ("MARTHA", "MARHTA", 0.961111, 96),  # transposition
    ("DWAYNE", "DUANE", 0.840000, 84),  # unequal lengths
    ("DIXON", "DICKSONX", 0.813333, 81),  # match window
    ("ABCDEF", "BCADEF", 0.944444, 94),  # three out-of-order characters are one transposition
    ("ABCDWXYZ", "ABCDQRST", 0.666667, 66),  # no prefix boost below Jaro 0.7
    ("ABCD", "ABCDEFGH", 0.900000, 90),  # exactly on the threshold and the length bound
    ("ABCDEFGHIJ", "ABCDEFGHIJKLMNOPQRSTU", 0.895238, 89),  # rounding up would accept it
    ("A", "A", 1.0, 100),  # window clamped at 0
    ("", "", 0.0, 0),  # empty names do not match
]


@pytest.mark.parametrize("a,b,sim,score", VECTORS)
def test_vectors(a, b, sim, score):
    got = jaro_winkler(a, b)
    assert abs(got - sim) < 1e-6
    assert math.floor(100 * got + 1e-9) == score
    assert jaro_winkler(b, a) == pytest.approx(got)


def test_null_gives_null():
    assert jaro_winkler(None, "A") is None and jaro_winkler("A", None) is None


def test_spark_scores_characters_and_full_unicode_upper_case(spark):
    rows = [("straße", "STRASSE"), ("Hôpital", "HOPITAL"), ("MARTHA", "MARHTA"), (None, "X")]
    df = spark.createDataFrame(rows, "a string, b string")
    out = df.select(similarity_score(jaro_winkler_col(F.upper("a"), F.upper("b"))).alias("s")).collect()
    # upper-casing turns ß into SS, so the first pair is identical
    assert [r.s for r in out] == [100, math.floor(100 * jaro_winkler("HÔPITAL", "HOPITAL") + 1e-9), 96, None]


def brute_histogram(s):
    h = [s.count(chr(c)) for c in range(65, 91)] + [s.count(" ")]
    return h + [len(s) - sum(h)]


def test_shared_letter_bound_never_drops_a_match(spark):
    rng = random.Random(7)
    alphabet = "ABCDEFGH ÉÖ"
    pairs = []
    for _ in range(3000):
        a = "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            i = rng.randrange(len(b) + 1)
            b.insert(i, rng.choice(alphabet)) if rng.random() < 0.5 else (b.pop(min(i, len(b) - 1)) if b else None)
        pairs.append((a, "".join(b) or "A"))
    df = spark.createDataFrame(pairs, "a string, b string")
    kept = df.select(
        "a", "b",
        may_reach(90, F.col("a"), F.col("b"), char_histogram(F.col("a")), char_histogram(F.col("b"))).alias("kept"),
        char_histogram(F.col("a")).alias("ha"),
    ).collect()
    for r in kept:
        assert list(r.ha) == brute_histogram(r.a)
        if math.floor(100 * jaro_winkler(r.a, r.b) + 1e-9) >= 90:
            assert r.kept, (r.a, r.b)


def test_length_ratio_bound():
    assert min_length_ratio(90) == pytest.approx(0.5)
    assert min_length_ratio(70) == pytest.approx(0.1)
