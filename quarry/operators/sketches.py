"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

HyperLogLog++ and the Greenwald-Khanna quantile summary are Spark built-ins
with mergeable partial states, so they run map-side and shuffle only sketches.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, name: str = "n_estimate") -> DataFrame:
    """One row: an estimate of the distinct non-null values (relative std. error ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quantiles(df: DataFrame, col: str, probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per probability ``p`` with ``value``, a value of rank within n/accuracy of n*p."""
    probs = [float(p) for p in probabilities]
    q = df.agg(F.percentile_approx(col, probs, accuracy).alias("_q"))
    pairs = F.transform(
        F.array(*[F.lit(p) for p in probs]),
        lambda p, i: F.struct(p.alias("p"), F.get(F.col("_q"), i).alias("value")),
    )
    return q.select(F.inline(pairs))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.0075, name: str = "n_estimate", tracked: int = 10_000) -> DataFrame:
    """Values holding more than about ``share`` of all rows, with estimated counts.

    One pass over a frequent-items sketch that follows ``tracked`` values, so
    only sketches are shuffled. An estimate is off by less than ``3.5 / tracked``
    of all rows.
    """
    top = F.expr(f"approx_top_k(`{col}`, {math.ceil(1 / share)}, {tracked})")
    found = df.agg(top.alias("_top"), F.count(F.lit(1)).alias("_total")).select("_total", F.inline("_top"))
    return found.filter(F.col("count") > F.col("_total") * share).select(F.col("item").alias(col), F.col("count").alias(name))
