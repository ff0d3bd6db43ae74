"""Groups of vectors whose cosine reaches a threshold, found exactly.

Vectors are scaled to length 1 and turned onto the principal axes of a sample,
which keeps all cosines and puts most of each vector into its first
components. Vectors whose first two components differ too much cannot be
close, so only neighbouring cells of a coarse grid are compared, tile by tile.
Within two tiles the products of the leading components are added up first.
What the rest can still add is at most the product of the lengths of both
rests; vectors that cannot reach the threshold with any other drop out, and a
tile is done when none is left.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import list_array, map_arrow, ship_package
from quarry.llm.components import connected_components
from quarry.sources.workspace import materialize

SAMPLE_ROWS = 4096
TILE_ROWS = 4096
STRIP = 512
LEADING = 8
LEAST_SIDE = 0.1
# Vectors of different lengths never match; so many groups of lengths keep the grid small.
LENGTH_GROUPS = 16
# A cell meets itself and these neighbours; the others meet it.
FORWARD = [(0, 0), (1, 0), (-1, 1), (0, 1), (1, 1)]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_close(df: DataFrame, threshold: float = 0.95, vector: str = "embedding", vec_id: str = "vec_id", tile_rows: int = TILE_ROWS) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to each vector.

    Two vectors are linked if they have the same number of components and their
    cosine is at least ``threshold`` (above 0), computed in double precision.
    ``n_links`` counts the other rows linked directly, copies of the vector
    among them; ``component_id`` is the smallest ``vec_id`` that links lead to,
    and ``kept`` marks its rows. Null vectors and those without a direction
    have no links. A null id is never the smallest and never kept, unless the
    whole group has none: then ``component_id`` is null. Columns with these
    names are replaced. At most :data:`SAMPLE_ROWS` vectors choose the axes,
    which only affects speed.
    """
    rows = df.drop("n_links", "component_id", "kept")
    # Copies are compared once.
    distinct = rows.filter(usable(F.col(vector))).groupBy(F.col(vector).alias("_vector")).agg(F.min(vec_id).alias("_least"), F.count(F.lit(1)).alias("_copies"))
    distinct = materialize(distinct.withColumn("_node", F.monotonically_increasing_id()), "vectors")
    links = materialize(_links(distinct, threshold, tile_rows), "vector-links")
    counts = links.groupBy("node").agg(F.sum("n").alias("_n"))
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))

    named = distinct.join(roots, distinct["_node"] == roots["node"], "left").select("_node", "_least", "_vector", "_copies", F.coalesce("root", "_node").alias("_root"))
    least = named.groupBy("_root").agg(F.min("_least").alias("component_id"))
    groups = named.join(least, "_root").join(counts, named["_node"] == counts["node"], "left")
    groups = groups.select("_vector", "component_id", (F.col("_copies") - 1 + F.coalesce("_n", F.lit(0))).alias("n_links"))
    joined = rows.join(groups, rows[vector] == groups["_vector"], "left").drop("_vector")
    component = F.when(F.col("n_links").isNull(), F.col(vec_id)).otherwise(F.col("component_id"))
    return joined.select(*rows.columns, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col(vec_id) == component, F.lit(False)).alias("kept"))


def principal_axes(vectors: list[np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vector a rotation that sorts its components by their size in the sample."""
    axes = {}
    for size in {len(v) for v in vectors}:
        unit = np.array([v / np.linalg.norm(v) for v in vectors if len(v) == size])
        axes[size] = np.linalg.eigh(unit.T @ unit)[1][:, ::-1]
    return axes


def _links(distinct: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """``node, n, root``: per tile, rows linked to a vector and one of the vectors it is connected to."""
    chosen = distinct.select("_node", "_vector").orderBy(F.xxhash64("_node")).limit(SAMPLE_ROWS).toArrow()["_vector"].to_pylist()
    axes = principal_axes([_scaled(np.array(v, float)) for v in chosen])
    side = max(LEAST_SIDE, float(np.sqrt(2 - 2 * min(threshold, 1))) + 1e-9)

    def rotate(batches):
        for batch in batches:
            sizes = pc.list_value_length(batch["_vector"]).to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                values = _scaled(pc.cast(part["_vector"].flatten(), pa.float64()).to_numpy().reshape(-1, size))
                values = values / np.linalg.norm(values, axis=1, keepdims=True)
                turned = values @ axes[size] if size in axes else values
                cells = [np.floor(turned[:, i] / side).astype(np.int32) if i < size else np.zeros(len(turned), np.int32) for i in (0, 1)]
                vectors = list_array(turned.ravel(), np.full(len(turned), size))
                yield pa.RecordBatch.from_arrays([part["_node"], part["_copies"], pa.array(np.full(len(turned), size % LENGTH_GROUPS, np.int32)), *map(pa.array, cells), vectors], names=["node", "copies", "size", "x", "y", "vector"])

    turned = materialize(map_arrow(distinct.select("_node", "_copies", "_vector"), rotate, "node bigint, copies bigint, size int, x int, y int, vector array<double>"), "turned")

    # At most LENGTH_GROUPS * (2 / LEAST_SIDE + 2) ** 2 cells, so both tables may be broadcast.
    cells = turned.groupBy("size", "x", "y").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("blocks"))
    step = F.explode(F.array(*[F.struct(F.lit(i).alias("step"), F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for i, (dx, dy) in enumerate(FORWARD)])).alias("_to")
    ahead = cells.select("size", "x", "y", "blocks", step).select("size", "x", "y", "blocks", "_to.*")
    other = cells.select("size", (F.col("x")).alias("x2"), F.col("y").alias("y2"), F.col("blocks").alias("blocks2"))
    pairs = ahead.withColumns({"x2": F.col("x") + F.col("dx"), "y2": F.col("y") + F.col("dy")}).join(other, ["size", "x2", "y2"])
    cell = [F.col(c) for c in ("x", "y")]
    left = pairs.select("size", *cell, "step", F.lit(True).alias("first"), F.struct("size", *cell, "step").alias("at"), "blocks", F.col("blocks2").alias("others"))
    right = pairs.select("size", F.col("x2").alias("x"), F.col("y2").alias("y"), "step", F.lit(False).alias("first"), F.struct("size", *cell, "step").alias("at"), F.col("blocks2").alias("blocks"), F.col("blocks").alias("others"))
    placed = turned.join(F.broadcast(left.unionByName(right)), ["size", "x", "y"]).withColumn("block", F.pmod("node", "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
    # Within one cell each two blocks meet once, and a block meets itself without a copy.
    same_cell = F.col("step") == 0
    placed = placed.filter(~same_cell | F.when(F.col("first"), F.col("block") <= F.col("other")).otherwise(F.col("other") < F.col("block")))
    tile = F.struct("at", F.when(F.col("first"), F.col("block")).otherwise(F.col("other")).alias("i"), F.when(F.col("first"), F.col("other")).otherwise(F.col("block")).alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        found = [_compare(table.take(pa.array(rows)), threshold) for rows in _by_length(table)]
        return pa.concat_tables([pa.table({c: pa.array([], pa.int64()) for c in ("node", "n", "root")}), *found])

    ship_package(distinct.sparkSession.sparkContext)
    return placed.select(tile.alias("tile"), "first", "node", "copies", "vector").groupBy("tile").applyInArrow(compare, "node bigint, n bigint, root bigint")


def _scaled(values: np.ndarray) -> np.ndarray:
    """Vectors divided by their largest component, so that squares neither overflow nor vanish."""
    return values / np.abs(values).max(axis=-1, keepdims=True)


def _by_length(table: pa.Table) -> list[np.ndarray]:
    sizes = pc.list_value_length(table["vector"]).to_numpy()
    return [np.flatnonzero(sizes == size) for size in np.unique(sizes)]


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links between the rows marked ``first`` and the others, or among the first if there are no others."""
    table = table.combine_chunks()
    first = table["first"].to_numpy(zero_copy_only=False) if isinstance(table["first"], pa.Array) else table["first"].to_numpy()
    matrix = table["vector"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    a = np.flatnonzero(first)
    alone = len(a) == len(first)
    b = a if alone else np.flatnonzero(~first)
    n, root = np.zeros(len(node), np.int64), np.arange(len(node))
    for start in range(0, len(b), STRIP):
        strip = b[start : start + STRIP]
        x, y = close_rows(matrix[a], matrix[strip], threshold)
        x, y = a[x], strip[y]
        if alone:
            x, y = x[x != y], y[x != y]
        else:
            n += np.bincount(y, copies[x], len(n)).astype(np.int64)
        n += np.bincount(x, copies[y], len(n)).astype(np.int64)
        join(root, x, y)
    linked = np.flatnonzero(n)
    return pa.table({"node": node[linked], "n": n[linked], "root": node[root[linked]]})


def close_rows(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows of ``a`` and ``b``, all of length 1, whose product reaches ``threshold``."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    products = np.zeros((len(a), len(b)))
    done, width = 0, LEADING
    while done < a.shape[1]:
        part = slice(done, done + width)
        products += a[rows, part] @ b[columns, part].T
        done, width = done + width, 2 * width
        rest = np.linalg.norm(a[rows, done:], axis=1)[:, None] * np.linalg.norm(b[columns, done:], axis=1)
        # Rounding must not drop a pair that lies just on the threshold.
        open_pairs = products + rest >= threshold - 1e-9
        live, across = open_pairs.any(1), open_pairs.any(0)
        rows, columns, products = rows[live], columns[across], products[np.ix_(live, across)]
        if not len(rows):
            return rows, columns
    x, y = np.nonzero(products >= threshold)
    return rows[x], columns[y]


def join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all places that the links ``a, b`` connect the same smallest ``root``."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]
