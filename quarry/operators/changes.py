"""Differences between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that agree in all but so many last bits are compared by one digest.
RANGE_BITS = 10


def changed_keys(old: DataFrame, new: DataFrame, key: str, value: str) -> DataFrame:
    """``key, change, old_value, new_value`` of every key that is ``added``, ``removed`` or ``changed``.

    A key (a bigint) occurs at most once in each version; its value may be null.
    Ranges of keys are compared by count and digest first, so rows of ranges that
    did not change are never shuffled.
    """
    both = old.select(key, value, F.lit(True).alias("_old")).unionByName(new.select(key, value, F.lit(False).alias("_old")))
    both = both.withColumn("_range", F.shiftright(key, RANGE_BITS))

    def digest(first: int, side: str):
        return F.bit_xor(F.when(F.expr(side), F.xxhash64(F.lit(first), key, value)))

    sides = [F.struct(F.count_if(F.expr(side)), digest(0, side), digest(1, side)).alias(name) for name, side in (("_a", "_old"), ("_b", "not _old"))]
    differ = both.groupBy("_range").agg(*sides).filter("not (_a <=> _b)").select("_range")

    def of(side: str):
        return F.max(F.when(F.expr(side), F.struct(value)))

    paired = both.join(differ, "_range", "left_semi").groupBy(key).agg(of("_old").alias("_a"), of("not _old").alias("_b")).filter("not (_a <=> _b)")
    change = F.when(F.col("_a").isNull(), "added").when(F.col("_b").isNull(), "removed").otherwise("changed")
    return paired.select(key, change.alias("change"), F.col("_a")[value].alias("old_value"), F.col("_b")[value].alias("new_value"))
