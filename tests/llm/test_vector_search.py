"""Exact top-k search against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>"


def vectors(n, seed):
    """Clustered vectors with ties, repeats, an odd length and broken components."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)]) for i in range(n)]
    broken = [None, [None] + [0.5] * 7, [float("nan")] * 8, [float("inf")] * 8, [0.25] * 5, [0.5] * 5]
    rows += [(n + i, v) for i, v in enumerate(broken)]
    return [*rows, (n + 10, rows[0][1]), (n + 11, rows[0][1]), rows[3], (None, rows[0][1])]


@pytest.mark.parametrize("k", [1, 10])
def test_matches_brute_force(spark, k):
    rows = vectors(900, k)
    df = spark.createDataFrame(rows, SCHEMA).select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"), F.lit(1).alias("rank"))
    got = vector_search.largest_products(df.filter("vec_id % 7 = 0"), df, k, query_rows=40, vector_rows=200).collect()
    whole = [(i, np.floor(1024 * np.array(v, np.float32).astype(float))) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    want = {}
    for q, a in whole:
        if q is not None and q % 7 == 0:
            scored = [(-int(a @ b), -1 if i is None else i) for i, b in whole if i != q and len(a) == len(b)]
            want[q] = sorted(scored)[:k]
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((-r["score"], -1 if r["vec_id"] is None else r["vec_id"]))
    assert found == {q: best for q, best in want.items() if best}


def test_fewer_vectors_than_asked_and_empty_tables(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, vector array<double>")
    assert [tuple(r) for r in vector_search.largest_products(df, df).orderBy("query_id").collect()] == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert vector_search.largest_products(df.limit(0), df.limit(0)).count() == 0


def test_every_node_covers_its_points():
    points = np.random.default_rng(0).normal(size=(3000, 5))
    points[100:400] = points[7]
    order, tree = vector_search.cover_tree(points)
    assert sorted(order) == list(range(3000))
    for i in range(len(tree.radius)):
        inside = points[order[tree.start[i] : tree.end[i]]]
        assert (np.linalg.norm(inside - tree.centre[i], axis=1) <= tree.radius[i] + 1e-9).all()
        below = range(tree.child[i], tree.child[i] + tree.children[i])
        assert [tree.end[c] for c in below] == [*[tree.start[c] for c in below][1:], *[tree.end[i]] * bool(below)]


def test_clustered_vectors_need_few_products():
    rng = np.random.default_rng(3)
    points = np.floor(1024 * (rng.normal(size=(40, 64))[rng.integers(0, 40, 9000)] + rng.normal(size=(9000, 64)) * 0.1))
    ids, queries = np.arange(9000), points[:1000]
    order, scores, found, scored = vector_search.best_products(ids[:1000], queries, ids, points, 10)
    assert scored < 0.3 * 1000 * 9000
    products = queries[order] @ points.T
    products[np.arange(1000), order] = -np.inf
    assert (scores == -np.sort(-products, axis=1)[:, :10]).all()
    assert (products[np.arange(1000)[:, None], found] == scores).all()
