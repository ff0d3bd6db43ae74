"""Whole-table and per-key aggregates.

All of these are single aggregations that Spark splits into a partial
(map-side) and a final step, so a hot key is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key; a null key is its own group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(col).distinct()


def distinct_count(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """One row: the exact number of distinct non-null values."""
    return df.agg(F.count_distinct(F.col(col)).alias(name))


def integer_mean(df: DataFrame, col: str = "value") -> DataFrame:
    """One row: 64-bit ``total``, ``n`` and ``mean`` truncated toward zero.

    ``div`` truncates like integer division, unlike ``avg``; total and mean
    are null when there are no values.
    """
    return df.agg(
        F.sum(F.col(col).cast("bigint")).alias("total"), F.count(F.col(col)).alias("n")
    ).withColumn("mean", F.when(F.col("n") > 0, F.expr("total div n")))


def min_max(df: DataFrame, col: str, by: Sequence[str] = (), names: tuple[str, str] = ("min_value", "max_value")) -> DataFrame:
    """Smallest and largest value in one pass, per ``by`` group when given."""
    return df.groupBy(*by).agg(F.min(col).alias(names[0]), F.max(col).alias(names[1]))


def total(df: DataFrame, col: Column | str, name: str) -> DataFrame:
    """One row: the exact sum of a column; null without rows."""
    c = F.col(col) if isinstance(col, str) else col
    return df.agg(F.sum(c).alias(name))
