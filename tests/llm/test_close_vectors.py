"""Vector groups against comparing all pairs in numpy."""

import random

import numpy as np
import pytest

from quarry.llm import close_vectors

SCHEMA = "vec_id bigint, embedding array<float>, n_links string, node int"


def brute_force(rows, threshold):
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    units = [np.array(v, np.float32).astype(float) if good else None for good, (_, v) in zip(usable, rows, strict=True)]
    near = [[j for j, w in enumerate(units) if j != i and v is not None and w is not None and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= threshold] for i, v in enumerate(units)]
    result = []
    for i, (own, _) in enumerate(rows):
        seen, stack = {i}, [i]
        while stack:
            new = set(near[stack.pop()]) - seen
            seen |= new
            stack += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        least = min(ids, default=None)
        result.append((own, len(near[i]), least, own is not None and own == least))
    return sorted(result, key=str)


@pytest.mark.parametrize("threshold,tile_rows", [(0.95, 16), (0.95, 4096), (0.6, 50), (0.999, 30)])
def test_matches_all_pairs(spark, threshold, tile_rows):
    rng = random.Random(int(threshold * 1000) + tile_rows)
    centres = [[rng.gauss(0, 1) for _ in range(12)] for _ in range(12)]
    rows = [(i, [c + rng.gauss(0, rng.choice([0.02, 0.2, 0.35])) for c in rng.choice(centres)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(30)] + [rows[3], rows[3], (2000, [3 * x for x in rows[3][1]]), (None, rows[5][1]), (None, [1e-30] * 5), (None, [1e-30] * 5)]
    odd = [None, [], [None] + [0.5] * 11, [0.0] * 12, [float("nan")] * 12, [float("inf")] * 12, [0.25] * 5, [-0.25] * 5, [1.0], [2.0], [-1.0], [1e30] * 5]
    rows += [(3000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(5)
    got = close_vectors.link_close(df, threshold, tile_rows=tile_rows)
    assert got.columns == ["vec_id", "embedding", "node", "n_links", "component_id", "kept"]
    assert sorted((tuple(r) for r in got.select("vec_id", "n_links", "component_id", "kept").collect()), key=str) == brute_force(rows, threshold)


def test_few_leading_components_decide_most_pairs():
    rng = np.random.default_rng(1)
    spread = rng.normal(size=(600, 64)) * 0.8 ** np.arange(64)
    units = spread / np.linalg.norm(spread, axis=1, keepdims=True)
    x, y = close_vectors.close_rows(units[:300], units[300:], 0.9)
    assert sorted(zip(x, y, strict=True)) == [tuple(p) for p in np.argwhere(units[:300] @ units[300:].T >= 0.9)]
    assert len(x)


def test_empty_table(spark):
    assert close_vectors.link_close(spark.createDataFrame([], SCHEMA)).count() == 0
