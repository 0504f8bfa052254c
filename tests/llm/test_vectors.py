"""Near copies among vectors and whitening, against brute force on small tables."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from crashlens.llm import collisions, nearest, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, links string, vector string, group string"


def _usable(vector) -> bool:
    return vector is not None and len(vector) > 0 and all(x is not None and math.isfinite(x) for x in vector)


def _linked(rows, least):
    """n_links and component of each (id, vector, label)."""
    links, component = Counter(), {r[0]: r[0] for r in rows}
    able = [(i, np.array(v, float), g) for i, v, g in rows if _usable(v) and any(v) and g is not None]
    near = []
    for i, u, g in able:
        for j, v, h in able:
            if i < j and g == h and len(u) == len(v) and u @ v / math.sqrt(u @ u) / math.sqrt(v @ v) >= least:
                near.append((i, j))
                links[i] += 1
                links[j] += 1
    for _ in rows:
        for i, j in near:
            component[i] = component[j] = min(component[i], component[j])
    return {i: (links[i], component[i]) for i in component}


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: groups of near copies, exact copies, and odd ones."""
    chance = np.random.default_rng(5)
    rows = []
    for centre in range(12):
        middle = chance.normal(size=16)
        for _ in range(1 + 4 * centre):
            rows.append(((middle + chance.normal(size=16) * 0.12 * (centre % 4)) * chance.uniform(0.1, 9), centre % 3))
    rows += [(chance.normal(size=16), i % 3) for i in range(60)]
    rows = [(i * 7 % 1009, [float(x) for x in v], int(g)) for i, (v, g) in enumerate(rows)]
    copy = rows[5]
    rows += [(2000, copy[1], copy[2]), (2001, copy[1], copy[2]), (2002, copy[1], None), (2003, None, 1), (2004, [0.0] * 16, 1)]
    rows += [(2005, [math.nan] * 16, 1), (2006, [None, 1.0], 1), (2007, [1.0, 2.0], 1), (2008, [2.0, 4.0], 1), (2009, [], 1)]
    rows += [(2010, [1e200] * 16, 2), (2011, [1e-200] * 16, 2)]
    return rows


def test_links_equal_brute_force(spark, vectors):
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in vectors], SCHEMA)
    found = collisions.linked_vectors(table, "vec_id", "embedding", "label", 0.93)
    assert found.columns == ["key", "n_links", "component_id"]
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == _linked([r for r in vectors if r[0] < 2010], 0.93) | {
        2010: (1, 2010), 2011: (1, 2010)
    }


def test_groups_cut_into_cells_lose_next_to_no_links(spark, vectors):
    table = spark.createDataFrame([(*r, "a", "b", "c") for r in vectors if r[0] < 2010], SCHEMA)
    found = {r[0]: r[1] for r in collisions.linked_vectors(table, "vec_id", "embedding", "label", 0.93, block=24).collect()}
    expected = {i: n for i, (n, _) in _linked([r for r in vectors if r[0] < 2010], 0.93).items()}
    assert all(found[i] <= n for i, n in expected.items())
    assert sum(found.values()) >= 0.998 * sum(expected.values())


def test_nearly_all_barely_similar_pairs_collide_often_enough():
    chance = np.random.default_rng(3)
    u = chance.normal(size=(4000, 32))
    u /= np.linalg.norm(u, axis=1)[:, None]
    side = chance.normal(size=u.shape)
    side -= (side * u).sum(1)[:, None] * u
    side /= np.linalg.norm(side, axis=1)[:, None]
    v = 0.931 * u + math.sqrt(1 - 0.931**2) * side
    lines = chance.normal(size=(collisions.LINES, 32))
    hits = (np.abs((u - v) @ lines.T) <= collisions.REACH * math.sqrt(2 - 2 * 0.93)).sum(1)
    assert (hits >= collisions.least_collisions()).mean() > 0.998


def test_registered_links(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    found = collisions.near_copies_of_embeddings(spark, folder)
    assert found.dtypes == [("vec_id", "bigint"), ("n_links", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    expected = {i: (n, c, i == c) for i, (n, c) in _linked(rows, 0.93).items()}
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert collisions.linked_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding", "label").count() == 0


def test_rank_one_updates_keep_the_decomposition():
    chance = np.random.default_rng(1)
    rows = np.concatenate((np.repeat(chance.normal(size=(3, 9)), 4, 0), chance.normal(size=(200, 9)) * np.arange(1, 10) ** 3, np.ones((5, 9))))
    first, second = whitening.Spectrum.empty(9), whitening.Spectrum.empty(9)
    for i, row in enumerate(rows):
        (first if i % 3 else second).add(row)
    first.merge(second)
    scatter = (rows - rows.mean(0)).T @ (rows - rows.mean(0))
    assert np.allclose(first.vectors * first.values @ first.vectors.T, scatter, rtol=0, atol=1e-11 * np.abs(scatter).max())
    assert np.allclose(first.vectors.T @ first.vectors, np.eye(9), atol=1e-12)


def test_registered_whitening_equals_a_full_decomposition(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    rows = [r for r in rows if _usable(r["embedding"])]
    x = np.floor(np.array([r["embedding"] for r in rows], float) * 1024).astype(int) + 100_000
    values, parts = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(0)) @ parts[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    n, sums = len(x), x.sum(0).tolist()
    found = {(r["vec_id"], r["component"]): r for r in whitening.whitened_embeddings(spark, folder).collect()}
    assert len(found) == 8 * len({r["vec_id"] for r in rows})
    signs = [1 if found[rows[0]["vec_id"], c + 1]["whitened"] * white[0, c] > 0 else -1 for c in range(8)]
    for row, entries, expected in zip(rows, x.tolist(), white, strict=True):
        deviation = sum((n * e - s) ** 2 for e, s in zip(entries, sums, strict=True))
        for c in range(8):
            got = found[row["vec_id"], c + 1]
            assert (got["n"], got["deviation"]) == (n, deviation)
            assert got["whitened"] * signs[c] == pytest.approx(expected[c], abs=1e-8)
            assert got["explained"] == pytest.approx(values[::-1][c] / values.sum(), rel=1e-9)
            assert got["identity_error"] < 1e-9


def test_whitening_of_few_directions_and_none(spark):
    schema = "v array<double>"
    flat = spark.createDataFrame([([1.0, 2.0, 3.0],), ([2.0, 2.0, 3.0],), ([4.0, 2.0, 3.0],)] * 3, schema)
    model = whitening.fit_whitening(flat, "v")
    assert model.directions.shape == (3, 1) and model.explained.tolist() == pytest.approx([1.0])
    same = whitening.fit_whitening(spark.createDataFrame([([1.0, 2.0],)] * 3, schema), "v")
    assert same.directions.shape == (2, 0)
    assert whitening.fit_whitening(spark.createDataFrame([], schema), "v") is None
    mixed = spark.createDataFrame([([1.0, 2.0],), ([3.0, 1.0],), ([1.0],), (None,), ([],), ([1.0, None],), ([math.inf, 0.0],)], schema)
    assert whitening.whole_vectors(mixed, "v").count() == 2


def test_nearest_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 500)
    monkeypatch.setattr(nearest, "TASK_QUERIES", 40)
    chance = np.random.default_rng(8)
    middles = chance.normal(size=(40, 24))
    rows = [(i, [float(x) for x in middles[i % 40] + 0.5 * chance.normal(size=24)]) for i in range(2400)]
    rows += [(3000 + i, rows[20][1]) for i in range(30)] + [(4000, [1.0, 2.0]), (4020, [2.0, 1.0]), (4040, [3.0]), (4060, None), (4080, [0.0] * 24)]
    table = spark.createDataFrame([(*r, 1, "a", "b", "c") for r in rows], SCHEMA)
    found = defaultdict(list)
    for r in nearest.nearest(table, table.where("vec_id % 20 = 0"), "vec_id", "embedding").orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found[r["query_id"]]) + 1
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    able, hits, wanted = [(i, np.array(v)) for i, v in rows if _usable(v) and any(v)], 0, 0
    for query, u in able:
        if query % 20 == 0:
            exact = {i: float(u @ v) for i, v in able if i != query and len(v) == len(u)}
            best = sorted(exact, key=lambda i: (-round(exact[i], 9), i))[:20]
            assert len(found[query]) == len(best)
            assert all(score == pytest.approx(exact[i]) for i, score in found[query])
            assert found[query] == sorted(found[query], key=lambda x: (-x[1], x[0]))
            hits, wanted = hits + len(set(best) & {i for i, _ in found[query]}), wanted + len(best)
    assert {i for i in found if found[i]} == {i for i, _ in able if i % 20 == 0} - {4040}
    assert hits >= 0.97 * wanted
    assert nearest.nearest(table.limit(0), table.limit(0), "vec_id", "embedding").count() == 0


@pytest.mark.parametrize("shape", ["lengths", "groups", "one side", "rare directions"])
def test_nearest_are_found_whatever_the_lengths_and_directions(shape):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(6000, 32))
    if shape == "lengths":
        vectors *= np.exp(1.5 * chance.normal(size=(6000, 1)))
    elif shape == "groups":
        vectors = (chance.normal(size=(60, 32))[chance.integers(0, 60, 6000)] + 0.05 * vectors) * np.exp(chance.normal(size=(6000, 1)))
    elif shape == "one side":
        vectors = 0.1 * vectors + 5
    else:
        vectors *= chance.random((6000, 32)) < 0.1
        vectors = vectors[np.abs(vectors).max(1) > 0]
    queries = vectors[::20]
    found = nearest.search_graph(nearest.build_graph(vectors), queries, 40)
    best = np.argsort(-(queries @ vectors.T), 1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(found.tolist(), best.tolist(), strict=True)]) > 0.97


def test_nearest_of_very_long_and_very_short_vectors():
    vectors = np.random.default_rng(6).normal(size=(50, 8))
    for scale in (1e150, 1e-150):
        found = nearest.search_graph(nearest.build_graph(vectors * scale), vectors * scale, 5)
        assert (np.sort(found, 1) == np.sort(np.argsort(-(vectors @ vectors.T), 1)[:, :5], 1)).all()
