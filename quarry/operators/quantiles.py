"""Exact quantiles of each group, found by narrowing ranges of values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.workspace import materialize

# Low bits of the result still open before each step and after the last.
OPEN_BITS = (64, 48, 32, 16, 8, 0)


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, shares: Mapping[str, int]) -> DataFrame:
    """For each group the number of values ``n`` and, for each name in ``shares``, a quantile.

    ``shares`` gives percentages from 1 to 100. The quantile is the smallest value such
    that at least so many percent of the group's values are as small; it always
    occurs. ``value`` is a whole number; null values are left out, null groups count.

    Rows are never sorted. Equal values are counted first. Then each step counts the
    values in ranges that share their leading bits, picks the range that holds the
    quantile, and looks only at that one from then on. A step's window holds at
    most ``2**16`` ranges of a group. The last step has ranges of one value, which
    are counted already, so it only picks out the few values that are left.
    """
    counts = materialize(df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("bigint").alias("_value")).agg(F.count(F.lit(1)).alias("_n")), "value-counts")
    # All steps but the last need no single values, so they share sums over short ranges.
    lowest = F.shiftleft(F.shiftright("_value", OPEN_BITS[-2]), OPEN_BITS[-2])
    sums = materialize(counts.groupBy(*by, lowest.alias("_value")).agg(F.sum("_n").alias("_n")), "range-counts")
    sizes = sums.groupBy(*by).agg(F.sum("_n").alias("n"))
    share = F.explode(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])).alias("_name", "_share")
    # The rank of the quantile, rounded up.
    wanted = sizes.select(*by, "n", share).withColumn("_rank", F.expr("(n * _share + 99) div 100"))
    keys = [*by, "_name"]
    up_to = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    for above, shift in pairwise(OPEN_BITS):
        within = [*by] if above == 64 else [*by, "_above"]
        ranges = (sums if shift else counts).select(*by, "_n", F.shiftright("_value", min(above, 63)).alias("_above"), F.shiftright("_value", shift).alias("_range"))
        if shift:
            ranges = ranges.groupBy(*by, "_above", "_range").agg(F.sum("_n").alias("_n"))
        else:
            # Written, so that Spark knows its size and need not shuffle all values if it is small.
            wanted = materialize(wanted, "quantile-ranges")
        found = wanted.join(_renamed(ranges if "_above" in within else ranges.drop("_above"), by), _equal(wanted, by, within)).drop(*[f"_{c}_2" for c in within])
        reached = found.withColumn("_up_to", F.sum("_n").over(up_to)).filter("_up_to >= _rank and _up_to - _n < _rank")
        wanted = reached.select(*keys, "n", (F.col("_rank") - F.col("_up_to") + F.col("_n")).alias("_rank"), F.col("_range").alias("_above"))
    return wanted.groupBy(*by, "n").agg(*[F.max(F.when(F.col("_name") == name, F.col("_above"))).alias(name) for name in shares])


def _renamed(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({c: f"_{c}_2" for c in (*by, "_above")})


def _equal(df: DataFrame, by: Sequence[str], keys: Sequence[str]):
    same = F.lit(True)
    for c in keys:
        same = same & df[c].eqNullSafe(F.col(f"_{c}_2"))
    return same
