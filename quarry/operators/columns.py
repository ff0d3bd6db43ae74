"""Column-wise transforms applied to every row or every map value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType


def scale(df: DataFrame, col: str, factor: float, name: str | None = None) -> DataFrame:
    """Multiply a numeric column (or every value of a map column) by ``factor`` as doubles.

    Nulls stay null. ``name`` defaults to replacing ``col``.
    """
    f = F.lit(float(factor))
    if isinstance(df.schema[col].dataType, MapType):
        scaled = F.transform_values(col, lambda _, v: v.cast("double") * f)
    else:
        scaled = F.col(col).cast("double") * f
    return df.withColumn(name or col, scaled)


def merge_map_sums(left: str, right: str, name: str = "merged") -> Column:
    """A map with the keys of both map columns, values added on shared keys (64-bit)."""
    return F.map_zip_with(
        left,
        right,
        lambda _, a, b: F.coalesce(a.cast("bigint"), F.lit(0).cast("bigint")) + F.coalesce(b.cast("bigint"), F.lit(0).cast("bigint")),
    ).alias(name)


def array_extremes(col: str) -> list[Column]:
    """Smallest and largest element of an array column, nulls skipped."""
    return [F.array_min(col).alias("min_value"), F.array_max(col).alias("max_value")]


def array_keep_first(col: str, name: str | None = None) -> Column:
    """Array elements with repeats removed, first occurrences kept in order."""
    return F.array_distinct(col).alias(name or col)
