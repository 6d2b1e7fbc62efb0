"""Whole blocks of names compared at once give the scores of single comparisons."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitalmerge.functions import jaro_winkler, name_blocks
from vitalmerge.functions.name_blocks import best_reaching, cell_matcher, pairs_reaching
from vitalmerge.plans.resolution import best_hospitals, fuzzy_candidates, fuzzy_links, name_signatures

from test_resolution import feed_df, master_df


def made_up_names(letters, longest, seed):
    """Random names; some of the right ones are left names with a letter dropped or none."""
    rng = random.Random(seed)
    left, right = (["".join(rng.choice(letters) for _ in range(rng.randint(0, longest))) for _ in range(n)] for n in (60, 50))
    right[:20] = left[:10] + [n[:3] + n[4:] for n in left[10:20]]
    return left, right


@pytest.mark.parametrize("threshold", [0, 50, 80, 90, 100])
@pytest.mark.parametrize("letters,longest", [("AB C", 8), ("ABCDE É", 20), ("AB", 90)])
def test_blocks_score_as_single_pairs(letters, longest, threshold):
    left, right = made_up_names(letters, longest, 5)
    every = {(i, j): math.floor(100 * jaro_winkler(a, b) + 1e-9) for i, a in enumerate(left) for j, b in enumerate(right)}
    want = {pair: score for pair, score in every.items() if score >= threshold}
    assert {(i, j): s for i, j, s in zip(*(part.tolist() for part in pairs_reaching(left, right, threshold)))} == want
    best = {i: min((-s, j) for (k, j), s in want.items() if k == i) for i in {i for i, _ in want}}
    assert {i: (-s, j) for i, j, s in zip(*(part.tolist() for part in best_reaching(left, right, threshold)))} == best


def test_best_hospitals_equal_the_best_of_all_candidates(spark):
    feed, master = feed_df(spark).where(F.col("cms_provider_id").isNull()), master_df(spark)
    best = best_hospitals(name_signatures(feed, "facility_name"), master, 60)
    assert sorted(map(tuple, best.collect())) == sorted(map(tuple, fuzzy_links(fuzzy_candidates(feed, master, 60)).collect()))
    assert best.count() >= 3


@pytest.mark.parametrize("best", [False, True])
@pytest.mark.parametrize("rows_a_batch", [1, 7, 500])
def test_a_stream_of_cells_is_compared_as_each_cell_alone(monkeypatch, best, rows_a_batch):
    rng, rows, want = random.Random(3), [], set()
    for n in range(40):  # made-up cities; some have names on one side only, two have a long list
        left, right = made_up_names("ABC ", 9, n)
        size = (60, 50) if n % 20 == 0 else (rng.randint(0, 4), rng.randint(0, 5))
        left, right = left[: size[0]], right[: size[1]]
        city = [f"CITY {n:02}", "TX", 0, n % 2]
        rows += [(*city, False, name, None) for name in left] + [(*city, True, name, f"H{k:02}") for k, name in enumerate(right)]
        scores = [(-math.floor(100 * jaro_winkler(a, b) + 1e-9), f"H{k:02}", i) for i, a in enumerate(left) for k, b in enumerate(right)]
        good = [s for s in scores if s[0] <= -70]
        good = [min(s for s in good if s[2] == i) for i in {s[2] for s in good}] if best else good
        want |= {(city[0], left[i], hospital, -score) for score, hospital, i in good}
    names = ["city_upper", "state_upper", "__i", "__j", "right", "name", "hospital_id"]
    types = [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.string()]
    table = pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    monkeypatch.setattr(name_blocks, "LISTED_PAIRS", 1000)
    got = pa.Table.from_batches(cell_matcher(70, best)(iter(table.to_batches(rows_a_batch))))
    assert {(r["city_upper"], r["left_name"], r["hospital_id"], r["score"]) for r in got.to_pylist()} == want


def test_small_cities_are_compared_together(monkeypatch):
    """A thousand cities of one pair each need a few comparisons of many pairs, not a thousand."""
    calls = []
    whole = name_blocks._Block.scores
    monkeypatch.setattr(name_blocks._Block, "scores", lambda self, *a: calls.append(1) or whole(self, *a))
    city = [f"C{n:04}" for n in range(1000) for _ in range(2)]
    rows = pa.table({"city_upper": city, "state_upper": ["TX"] * 2000, "__i": [0] * 2000, "__j": [0] * 2000,
                     "right": [False, True] * 1000, "name": ["NORTH CLINIC", "NORTH CLINICS"] * 1000, "hospital_id": [None, "H1"] * 1000})
    assert sum(b.num_rows for b in cell_matcher(90, True)(iter(rows.to_batches()))) == 1000
    assert len(calls) < 5
