"""Approximate counts stay within 5% of exact ones; VIN-linked groups equal a
brute-force union-find; the graph operator is exact."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from crashlens import reports as R
from crashlens.operators.graph import connected_components
from crashlens.plans import analyses as A
from tests.oracle import canonical, duck_rows

APPROX = {
    "approx_female_crashes_by_state": (R.approx_female_crashes_by_state, A.FEMALE_CRASHES_BY_STATE_SQL),
    "approx_injury_crashes_by_make": (
        R.approx_injury_crashes_by_make,
        f"SELECT VEH_MAKE_ID, crashes FROM ({A.INJURY_CRASHES_BY_MAKE_SQL}) r",
    ),
    "approx_alcohol_zip_crash_counts": (R.approx_alcohol_zip_crash_counts, A.ALCOHOL_POSITIVE_CRASHES_BY_ZIP_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(APPROX))
def test_approx_within_five_percent(spark, data_root, name, scale):
    report, exact_sql = APPROX[name]
    folder = os.path.join(data_root, scale)
    got = dict(tuple(r) for r in report(spark, folder).collect())
    want = dict(duck_rows(folder, exact_sql))
    assert set(got) == set(want)
    for key, exact in want.items():
        assert isinstance(got[key], float)
        assert abs(got[key] - exact) <= 0.05 * exact, (key, got[key], exact)


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = {}
    for vin, crash in pairs:
        by_vin.setdefault(vin, set()).add(crash)
    for crashes in by_vin.values():
        crashes = sorted(crashes)
        for c in crashes[1:]:
            a, b = find(crashes[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in {c for cs in by_vin.values() for c in cs if len(cs) > 1}:
        groups.setdefault(find(c), set()).add(c)
    return [(c, min(g), len(g)) for g in groups.values() for c in g]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vin_groups_equal_union_find(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pairs = duck_rows(folder, "SELECT DISTINCT VIN, CRASH_ID FROM crash_units WHERE VIN IS NOT NULL")
    got = [tuple(r) for r in R.vin_linked_crash_groups(spark, folder).collect()]
    assert canonical(got) == canonical(_union_find_groups(pairs))
    assert all(gid <= cid and size >= 2 for cid, gid, size in got)


def _components_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), set()).add(n)
    return sorted((n, min(c)) for c in comps.values() for n in c)


@pytest.mark.parametrize("shape", ["chain", "random", "stars"])
def test_connected_components_exact(spark, shape):
    rng = random.Random(5)
    if shape == "chain":
        order = list(range(1, 80))
        rng.shuffle(order)
        edges = list(zip(order, order[1:]))
    elif shape == "random":
        edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)]
    else:
        edges = [(hub, hub * 100 + k) for hub in range(1, 6) for k in range(30)] + [(1, 2), (7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = sorted(tuple(r) for r in connected_components(df).collect())
    assert got == _components_brute(edges)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_vin_groups_equal_sql(spark, data_root, scale):
    from crashlens.plans.linkage import VIN_LINKED_CRASH_GROUPS_SQL
    from tests.oracle import assert_matches

    folder = os.path.join(data_root, scale)
    assert_matches(R.vin_linked_crash_groups(spark, folder), folder, VIN_LINKED_CRASH_GROUPS_SQL)


def test_small_groups_are_counted_exactly(spark):
    from crashlens.operators.aggregates import approx_count_distinct_by

    # 3000 groups of ten ids each (made up): one lost id would be a 10% error.
    df = spark.range(30000).select((F.col("id") % 3000).alias("g"), (F.col("id") * 7919).alias("x"))
    df = df.unionByName(spark.createDataFrame([(None, 1), (None, 2)], "g long, x long"))
    got = {r.g: r.n for r in approx_count_distinct_by(df, ["g"], "x", "n").collect()}
    assert len(got) == 3001
    assert all(v == 10.0 for k, v in got.items() if k is not None) and got[None] == 2.0
