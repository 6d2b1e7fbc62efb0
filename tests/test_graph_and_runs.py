"""Connected components and run assignment against brute-force versions."""

import datetime as dt
import random

from vitalmerge.operators.graph import component_labels
from vitalmerge.plans.runs import first_run_seeing

T = dt.datetime


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(("L", a))] = find(("R", b))
    groups = {}
    for a, _ in edges:
        groups.setdefault(find(("L", a)), set()).add(a)
    return {a: min(g) for g in groups.values() for a in g}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"f{rng.randrange(60):02d}", f"x{rng.randrange(45)}") for _ in range(70)]
    edges += [("f98", "x98"), ("f99", "x98")]  # a small separate component
    labels = {r.left: r.label for r in component_labels(spark.createDataFrame(edges, "left string, right string")).collect()}
    assert labels == brute_components(edges)


def test_first_run_seeing_matches_brute_force(spark):
    rng = random.Random(5)
    runs = sorted({T(2025, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 60)) for _ in range(25)})
    runs_df = spark.createDataFrame([(i, t, "scheduled") for i, t in enumerate(runs + runs[:3])], "run_id long, run_at timestamp_ntz, run_kind string")
    times = [T(2024, 12, 1)] + [T(2025, 1, 1) + dt.timedelta(minutes=rng.randrange(60 * 24 * 70)) for _ in range(300)] + runs[:5] + [None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, ts timestamp_ntz")
    got = {r.id: r.observed_at for r in first_run_seeing(rows, "ts", runs_df).collect()}
    want = {}
    for i, t in enumerate(times):
        later = [r for r in runs if t is not None and r >= t]
        if later:
            want[i] = min(later)
    assert got == want


def test_long_chain_is_one_component(spark):
    edges = spark.range(300).selectExpr("explode(array(lpad(id, 4, '0'), lpad(id + 1, 4, '0'))) as left", "concat('link-', id) as right")
    labels = component_labels(edges)
    assert labels.count() == 301 and labels.select("label").distinct().count() == 1
