"""Exact search for the largest inner products with two cover trees.

Vectors and queries are dealt into blocks, and each pair of blocks is one
task's work. Both blocks are indexed by a cover tree, whose nodes hold their
points within a covering radius of a centre. Each leaf of queries first looks at
the leaves that lie best for it. Then pairs of nodes are opened from the roots
down. Their centres and radii allow a largest inner product; if that is below the
worst kth score found so far by any query of the query node, the whole pair is
dropped. All vectors that remain for a leaf of queries are scored together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import ship_package
from quarry.llm.chunk_table import spans

# Vectors and queries of a leaf; vectors that are scored together; children of a node.
LEAF = 32
QUERY_LEAF = 64
TOGETHER = 2048
CENTRES = 16
NO_ID = np.iinfo(np.int64).min
FOUND = ["query_id", "_query", "vec_id", "score"]


def whole_numbers(vector: Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component as doubles; null for vectors with null or non-finite components."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * scale).cast("double")))


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 10, query_rows: int = 2048, vector_rows: int = 8192) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of doubles holding
    whole numbers whose products stay below 2**53; null vectors take no part,
    and vectors of another length than the query's do not match it. Vectors
    with the query's own id are left out. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Repeated
    vectors all count, repeated queries are answered once. ``query_rows`` and
    ``vector_rows`` set the size of a block, not which rows are compared.
    """
    asked = queries.filter("vector is not null and vec_id is not null").select("vec_id", "vector").distinct()
    given = vectors.filter("vector is not null").select("vec_id", "vector")
    across, down = (max(1, -(-table.count() // rows)) for table, rows in ((asked, query_rows), (given, vector_rows)))
    # Blocks are numbered pairs; each side is repeated once for every block of the other.
    q = asked.withColumn("_query", F.xxhash64("vec_id", "vector")).withColumn("_q", F.pmod("_query", F.lit(across)).cast("int"))
    q = q.withColumn("_v", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
    v = given.withColumn("_v", F.pmod(F.monotonically_increasing_id(), F.lit(down)).cast("int"))
    v = v.withColumn("_q", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = [_search_block(*a, *b, k) for a in _by_length(asked) for b in _by_length(given) if a[-1].shape[1] == b[-1].shape[1]]
        return pa.concat_tables([pa.table([pa.array([], pa.int64())] * len(FOUND), FOUND), *(pa.table(f, FOUND) for f in found)])

    ship_package(queries.sparkSession.sparkContext)
    best = q.groupBy("_q", "_v").cogroup(v.groupBy("_q", "_v")).applyInArrow(search, ", ".join(f"{name} bigint" for name in FOUND))
    order = Window.partitionBy("query_id", "_query").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _by_length(table: pa.Table):
    """The number columns and the matrix of the vectors of each length."""
    table = table.combine_chunks()
    sizes = pc.list_value_length(table.column("vector")).to_numpy()
    for size in np.unique(sizes):
        rows = table.take(pa.array(np.flatnonzero(sizes == size)))
        matrix = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, size)
        names = [name for name in ("vec_id", "_query") if name in rows.column_names]
        # A null id becomes the smallest number: it equals no query's and comes first on ties.
        yield *(pc.fill_null(rows.column(name), NO_ID).to_numpy() for name in names), matrix


class Tree(NamedTuple):
    """Nodes of a cover tree, the root first and the children of a node side by side.

    Node i holds the points ``start[i]`` to ``end[i]``, all within ``radius[i]`` of ``centre[i]``.
    """

    centre: np.ndarray
    length: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray
    child: np.ndarray
    children: np.ndarray


def cover_tree(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, Tree]:
    """An order of the points in which every node is a range, and the tree.

    Centres of a node's children are taken from its points, each as far as possible
    from those before it, until all points lie within half of the node's radius or
    there are :data:`CENTRES`. Each point goes to its nearest centre. Nodes of up to
    ``leaf`` points have no children.
    """
    order = np.arange(len(points))
    nodes = [(order[0], 0, len(points))]
    rows = []
    for centre, start, end in nodes:
        held = order[start:end].copy()
        apart = np.linalg.norm(points[held] - points[centre], axis=1)
        radius, child, centres = apart.max(), len(nodes), [centre]
        if len(held) > leaf and radius:
            nearest = np.zeros(len(held), np.int64)
            while len(centres) < CENTRES and (apart.max() > radius / 2 or len(centres) == 1):
                centres.append(held[apart.argmax()])
                new = np.linalg.norm(points[held] - points[centres[-1]], axis=1)
                nearest[new < apart] = len(centres) - 1
                apart = np.minimum(apart, new)
            order[start:end] = held[np.argsort(nearest, kind="stable")]
            ends = start + np.cumsum(np.bincount(nearest, minlength=len(centres)))
            nodes += zip(centres, [start, *ends[:-1].tolist()], ends.tolist(), strict=True)
        rows.append((centre, radius, start, end, child, len(nodes) - child))
    centre, radius, start, end, child, children = map(np.array, zip(*rows, strict=True))
    return order, Tree(points[centre], np.linalg.norm(points[centre], axis=1), radius, start, end, child, children)


def _search_block(query_ids: np.ndarray, numbers: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[pa.Array]:
    """The best ``k`` of the vectors for each query, unranked."""
    order, scores, found, _ = best_products(query_ids, queries, ids, vectors, k)
    row, column = np.nonzero(np.isfinite(scores))
    hits = found[row, column]
    return [pa.array(query_ids[order][row]), pa.array(numbers[order][row]), pa.array(hits, mask=hits == NO_ID), pa.array(scores[row, column].astype(np.int64))]


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """An order of the queries, their ``k`` best scores and the ids with them, and how many pairs were scored."""
    (query_order, q), (order, v) = cover_tree(queries, QUERY_LEAF), cover_tree(vectors)
    queries, query_ids, vectors, ids = queries[query_order], query_ids[query_order], vectors[order], ids[order]
    scores, found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
    scored = 0

    def score(a: int, leaves: np.ndarray) -> int:
        rows, columns = slice(q.start[a], q.end[a]), spans(v.start[leaves], v.end[leaves] - v.start[leaves])
        _keep_best(queries[rows] @ vectors[columns].T, query_ids[rows], ids[columns], scores[rows], found[rows])
        return (q.end[a] - q.start[a]) * len(columns)

    q_leaves, v_leaves = np.flatnonzero(q.children == 0), np.flatnonzero(v.children == 0)
    promising = q.centre[q_leaves] @ v.centre[v_leaves].T
    first = {}
    for a, products in zip(q_leaves.tolist(), promising, strict=True):
        best = np.argsort(-products)
        enough = 1 + np.searchsorted(np.cumsum((v.end - v.start)[v_leaves[best]]), 2 * k + LEAF)
        first[a] = v_leaves[best[:enough]]
        scored += score(a, first[a])

    worst = np.array([scores[a:b, -1].min() for a, b in zip(q.start, q.end, strict=True)])
    a, b, done = np.zeros(1, np.int64), np.zeros(1, np.int64), []
    while len(a):
        most = np.einsum("ij,ij->i", q.centre[a], v.centre[b]) + q.radius[a] * v.length[b] + v.radius[b] * q.length[a] + q.radius[a] * v.radius[b]
        most += 1e-9 * np.abs(most) + 1e-6
        near = most >= worst[a]
        a, b, most = a[near], b[near], most[near]
        leaf = (q.children[a] == 0) & (v.children[b] == 0)
        done.append((a[leaf], b[leaf], most[leaf]))
        a, b = a[~leaf], b[~leaf]
        # The wider node is opened.
        wider = (v.children[b] == 0) | ((q.children[a] > 0) & (q.radius[a] > v.radius[b]))
        a, b = (
            np.concatenate([spans(q.child[a[wider]], q.children[a[wider]]), np.repeat(a[~wider], v.children[b[~wider]])]),
            np.concatenate([np.repeat(b[wider], q.children[a[wider]]), spans(v.child[b[~wider]], v.children[b[~wider]])]),
        )

    a, b, most = map(np.concatenate, zip(*done, strict=True))
    by_promise = np.lexsort((-most, a))
    a, b, most = a[by_promise], b[by_promise], most[by_promise]
    for leaf in np.unique(a).tolist():
        own = slice(*np.searchsorted(a, [leaf, leaf + 1]))
        left = ~np.isin(b[own], first[leaf])
        leaves, bounds = b[own][left], most[own][left]
        while len(leaves):
            take = 1 + np.searchsorted(np.cumsum(v.end[leaves] - v.start[leaves]), TOGETHER)
            scored += score(leaf, leaves[:take])
            near = bounds[take:] >= scores[q.start[leaf] : q.end[leaf], -1].min()
            leaves, bounds = leaves[take:][near], bounds[take:][near]
    return query_order, scores, found, scored


def _keep_best(products: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
    """Put those of the products that are among a query's best into ``scores``, and their ids into ``found``."""
    k = scores.shape[1]
    products[query_ids[:, None] == ids] = -np.inf
    for row in np.flatnonzero((products >= scores[:, -1:]).any(1)):
        better = np.flatnonzero(products[row] >= scores[row, -1])
        if len(better) > 4 * k:
            # No more than k of them can matter, but for ties with the kth.
            better = better[products[row, better] >= np.partition(products[row, better], -k)[-k]]
        merged, names = np.append(scores[row], products[row, better]), np.append(found[row], ids[better])
        best = np.lexsort((names, -merged))[:k]
        scores[row], found[row] = merged[best], names[best]
