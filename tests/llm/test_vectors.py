"""Clusters and hard negatives, compared with plain loops over made-up vectors."""
from __future__ import annotations

import hashlib
import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from culdesac.llm.clustering import cluster_vectors, nearest
from culdesac.llm.cover_tree import CoverTree
from culdesac.llm.negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, x string, row string, cluster int"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Groups of close vectors, copies, and rows that can't take part."""
    r = random.Random(3)
    centres = [[r.gauss(0, 1) for _ in range(64)] for _ in range(12)]
    rows = [(i, [c + r.gauss(0, 0.3) for c in r.choice(centres)], r.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[7][1], r.randrange(3)) for i in range(20)] + [rows[9], rows[9]]
    rows += [(400, None, 1), (401, [math.nan] * 64, 1), (402, [1.0] * 63 + [math.inf], 1), (403, [1.0] * 63 + [None], 1), (450, [0.0] * 64, 2)]
    rows += [(500, [0.5] * 10, 1), (501, [], 0), (550, rows[3][1], None), (551, [3e4] * 64, 1), (552, [1e30] * 64, 1)]
    return [(i, v, label, "clash", None, 1) for i, v, label in rows]


def whole(vector) -> list[int] | None:
    if vector is None or any(c is None or not math.isfinite(c) or abs(c) > 32767 for c in vector):
        return None
    return [math.floor(256 * float(np.float32(c))) for c in vector]


def test_clusters_equal_a_plain_loop(spark, vectors):
    kept = [(i, x) for i, v, *_ in vectors if (x := whole(v)) is not None and len(x) == 64]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in kept[:9]]

    def assign(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(3):
        where = [assign(x)[1] for _, x in kept]
        for c in set(where):
            own = [x for (_, x), w in zip(kept, where, strict=True) if w == c]
            centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    expected = sorted((i, c, d, tuple(centroids[c])) for i, x in kept for d, c in [assign(x)])
    got = cluster_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(3), "embedding", clusters=9, rounds=3, seed=2).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in got) == expected
    assert {r.inertia for r in got} == {sum(d for _, _, d, _ in expected)}
    assert all(r.cluster_inertia == sum(d for _, c, d, _ in expected if c == r.cluster) for r in got)


def test_clusters_of_nothing_and_of_few(spark, vectors):
    table = spark.createDataFrame(vectors, SCHEMA)
    assert cluster_vectors(table.limit(0), "embedding", 4, 2, 1).count() == 0
    assert [r.distance for r in cluster_vectors(table.where("vec_id in (1, 2)"), "embedding", 4, 2, 1).collect()] == [0, 0]


def test_ties_go_to_the_first_centroid():
    x = np.zeros((1, 64))
    far, near = np.full(64, 9), np.r_[2, np.zeros(63)]
    assert [a.tolist() for a in nearest(x, np.array([far, near, -near, near]))] == [[1], [4]]


def test_tree_finds_what_a_scan_finds():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 8)) * 90
    points = np.floor(centres[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 8)) * 4)
    points[:700] = points[0]
    names = rng.permutation(6000)
    queries, tree = np.r_[points[::500], np.zeros((1, 8))], CoverTree(points)
    low, high = np.full(len(queries), -3e4), np.linspace(-1e4, 6e4, len(queries))
    visited = []

    def fits(asking, members):
        visited.append(len(asking) * len(members))
        return np.ones((len(asking), len(members)), bool)

    query, vector, product = tree.search(queries, low, high, 4, fits, names)
    expected = []
    for q, asked in enumerate(queries):
        scores = points @ asked
        inside = np.flatnonzero((scores >= low[q]) & (scores <= high[q]))
        expected += [(q, names[v], scores[v]) for v in inside[np.lexsort((names[inside], -scores[inside]))][:4]]
    assert list(zip(query, names[vector], product, strict=True)) == expected
    assert sum(visited) < len(queries) * len(points) / 2  # most vectors are never looked at


def test_negatives_equal_a_plain_loop(spark, vectors):
    rows = [(i, x, label) for i, v, label, *_ in vectors if label is not None and (x := whole(v)) is not None]
    expected = []
    for a, (anchor, x, label) in enumerate(rows):
        if anchor % 50:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=False)), i, other) for b, (i, y, other) in enumerate(rows) if a != b)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fine = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            expected += [(anchor, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fine, 1)]
    table = spark.createDataFrame(vectors, SCHEMA).repartition(3)
    got = hard_negatives(table, "embedding", F.col("vec_id") % 50 == 0).drop("positive_rank").collect()
    assert sorted(map(tuple, got)) == sorted(expected) and len({r.anchor_id for r in got}) > 3


def test_no_negatives_in_an_empty_table(spark, vectors):
    assert hard_negatives(spark.createDataFrame(vectors, SCHEMA).limit(0), "embedding", F.lit(True)).count() == 0


def test_memory_of_a_search_does_not_grow_with_its_queries(monkeypatch):
    monkeypatch.setattr("culdesac.llm.cover_tree.LEAF", 8)
    monkeypatch.setattr("culdesac.llm.cover_tree.PAIRS_AT_ONCE", 1 << 15, raising=False)
    r = np.random.default_rng(1)
    vectors = r.integers(-99, 99, (2000, 8)).astype(float)
    tree, queries = CoverTree(vectors), np.repeat(vectors, 2, axis=0)
    low, high = np.full(len(queries), -np.inf), np.full(len(queries), np.inf)
    tracemalloc.start()
    query, _, product = tree.search(queries, low, high, 3, lambda asking, members: np.ones((len(asking), len(members)), bool), np.arange(2000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
    assert query.tolist() == np.repeat(np.arange(4000), 3).tolist()
    assert product.reshape(-1, 3).tolist() == (-np.sort(-(queries @ vectors.T), axis=1)[:, :3]).tolist()
