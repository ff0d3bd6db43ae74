"""The last earlier row of the same key: as-of joins and neighbours in an order.

A key's rows are cut into stretches of the order, and many tasks share them, so
one busy key does not fill a single task. Within a stretch a running window
finds the last earlier value; only the last value of each stretch is carried on
to later ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Microseconds that one task handles at a time for one key.
STRETCH = 6 * 3600 * 1_000_000


def carry_last(df: DataFrame, by: Sequence[str], order_by: Sequence[str], stretch: Column, value: Column, name: str, until: Column | None = None) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the earlier rows with the same ``by``.

    Rows are taken in ascending ``order_by`` order, nulls first. ``stretch``
    coarsens that order: no row of a smaller stretch comes after one of a
    larger stretch. Rows that are equal in ``order_by`` come in any order, so
    include columns that tell them apart. Null keys equal each other.

    If values are soon of no more use, ``until`` gives the last stretch in which
    each row's value still is. Rows are then copied to the stretches up to that one
    instead of looking for the last value of every stretch, and older values can be missed.
    """
    placed = df.withColumns({"_stretch": stretch, "_value": value, "_carried": F.lit(False)})
    if until is None:
        rows = placed.unionByName(_stretch_ends(placed, by, order_by), allowMissingColumns=True)
    else:
        reached = F.explode_outer(F.sequence("_stretch", F.greatest("_stretch", until)))
        carried = F.coalesce(F.col("_reached") > F.col("_stretch"), F.lit(False))
        rows = placed.withColumn("_reached", reached).withColumns({"_carried": carried, "_stretch": F.col("_reached")})

    # What earlier stretches leave comes in as more rows, first in their stretch, so no row has to be joined.
    inside = Window.partitionBy(*by, "_stretch").orderBy(F.desc("_carried"), *order_by).rowsBetween(Window.unboundedPreceding, -1)
    found = rows.withColumn("_last", F.last("_value", ignorenulls=True).over(inside))
    return found.filter("not _carried").select(*[c for c in df.columns if c != name], F.col("_last").alias(name))


def _stretch_ends(placed: DataFrame, by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """For each key and stretch the last ``_value`` of the stretches before it, if there is any."""
    place = F.when(F.col("_value").isNotNull(), F.struct(*order_by))
    ends = placed.groupBy(*by, "_stretch").agg(F.max_by("_value", place).alias("_end"))
    earlier = Window.partitionBy(*by).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    return ends.select(*by, "_stretch", F.last("_end", ignorenulls=True).over(earlier).alias("_value"), F.lit(True).alias("_carried")).filter("_value is not null")


def latest_before(left: DataFrame, right: DataFrame, by: str, at: str, tie: str, name: str, stretch: int = STRETCH) -> DataFrame:
    """As-of join: for each row of ``left`` the latest row of ``right`` with the same ``by`` and a smaller ``at``.

    ``at`` is a number, such as microseconds since 1970; with negated numbers the
    next row after each is found. Adds ``name``, a struct of the found row's
    columns; null if there is none, or if the row's own ``by`` or ``at`` is null. Of
    several rows of ``right`` at the same ``at``, the one with the greatest ``tie``
    counts. Every row of ``left`` is kept once.
    """
    placed = F.col(by).isNotNull() & F.col(at).isNotNull()
    no_tie = F.lit(None).cast(right.schema[tie].dataType)
    key = [F.col(by).alias("_by"), F.col(at).alias("_at")]
    asked = left.filter(placed).select(*key, F.lit(0).alias("_side"), no_tie.alias("_tie"), F.struct(*left.columns).alias("_left"))
    given = right.filter(placed).select(*key, F.lit(1).alias("_side"), F.col(tie).alias("_tie"), F.struct(*right.columns).alias("_right"))
    # At the same time the asking row comes first, so it sees only rows before it.
    events = asked.unionByName(given, allowMissingColumns=True)
    carried = carry_last(events, ["_by"], ["_at", "_side", "_tie"], F.floor(F.col("_at") / stretch), F.col("_right"), "_found")
    answered = carried.filter("_side = 0").select("_left.*", F.col("_found").alias(name))
    return answered.unionByName(left.filter(~placed), allowMissingColumns=True)
