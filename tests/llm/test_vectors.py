"""Clusters and nearest vectors against plain versions that compare everything."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from folio.llm import neighbours
from folio.llm.centroids import cluster_vectors
from folio.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, row string, cluster int"


def vectors(count, dims=64, seed=3):
    rng = np.random.default_rng(seed)
    middles = rng.standard_normal((5, dims))
    return [(i, (middles[i % 5] + rng.standard_normal(dims)).astype(np.float32).tolist()) for i in range(count)]


def odd_vectors(dims=64):
    full = [0.5] * dims
    return [(9001, None), (9002, []), (9003, [0.0] * dims), (9004, [*full[1:], None]), (9005, [*full[1:], math.nan]), (9006, [*full[1:], math.inf]), (9000, full[1:])]


def frame(spark, rows):
    """With extra columns named like those that the operators use."""
    return spark.createDataFrame([(i, v, "x", None) for i, v in rows], SCHEMA)


def plain_clusters(rows, k=16, rounds=3):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1])
    centres = [v for _, v in sorted(kept, key=key)[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (apart(v, centres[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        for c, members in groups.items():
            centres[c] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, c, apart(v, centres[c]), centres[c]) for i, v in kept for c in [nearest(v)])


def test_clusters_equal_those_of_all_distances(spark):
    rows = vectors(150) + vectors(150)[:20] + odd_vectors()
    found = cluster_vectors(frame(spark, rows)).collect()
    expected = plain_clusters(rows)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == expected
    total = sum(e[2] for e in expected)
    assert {r.inertia for r in found} == {total}
    assert all(r.cluster_inertia == sum(e[2] for e in expected if e[1] == r.cluster) for r in found)


def test_few_huge_or_no_vectors(spark):
    few = vectors(3)
    assert sorted((r.vec_id, r.distance) for r in cluster_vectors(frame(spark, few)).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert cluster_vectors(frame(spark, few).limit(0)).count() == 0
    assert cluster_vectors(frame(spark, [(1, [3e38] * 64), (2, [-3e38] * 64), (None, [1.0] * 64)])).count() == 3


def plain_neighbours(rows, queries, k):
    matrix = np.array([v for _, v in rows])
    out = {}
    for q in queries:
        apart = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        out[rows[q][0]] = sorted((d, rows[i][0]) for i, d in enumerate(apart) if i != q)[:k]
    return out


def by_query(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def recall(found, expected):
    hits = sum(len({i for _, i in found[q]} & {i for _, i in near}) for q, near in expected.items())
    return hits / sum(len(near) for near in expected.values())


def test_small_tables_are_searched_whole(spark):
    rows = vectors(7) + odd_vectors() + [(None, [1.0] * 64)]
    found = by_query(nearest_neighbours(frame(spark, rows), F.col("vec_id") % 3 == 0))
    expected = plain_neighbours(vectors(7), [0, 3, 6], 10)
    assert {q: [i for _, i in near] for q, near in found.items()} == {q: [i for _, i in near] for q, near in expected.items()}
    assert all(abs(a - b) < 1e-12 for q in found for (a, _), (b, _) in zip(found[q], expected[q]))
    assert nearest_neighbours(frame(spark, rows).limit(0), F.lit(True)).count() == 0


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 1000)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 20)
    rows = vectors(4000, dims=32)
    found = by_query(nearest_neighbours(frame(spark, rows), F.col("vec_id") % 100 == 0))
    expected = plain_neighbours(rows, range(0, 4000, 100), 10)
    assert found.keys() == expected.keys() and all(len(near) == 10 for near in found.values())
    assert recall(found, expected) >= 0.95


def test_a_third_of_equal_vectors(spark):
    chance = random.Random(1)
    rows = vectors(3000, dims=16)
    rows = [(i, rows[0][1] if chance.random() < 0.33 else v) for i, v in rows]
    copies = [i for i, v in rows if v == rows[0][1]]
    found = by_query(nearest_neighbours(frame(spark, rows), F.col("vec_id") == 0))
    assert found == {0: [(0.0, i) for i in copies[1:11]]}
