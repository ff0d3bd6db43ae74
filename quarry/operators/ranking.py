"""Top-k, ranking and arg-max operators.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
its own k best rows and only those reach the final merge, so no full sort
happens. Ranks are then numbered over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.workspace import fresh_dir


def top_k(df: DataFrame, order_by: Sequence[Column], k: int | None, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order_by`` order with a 1-based ``rank``; all rows with ``k=None``.

    ``order_by`` must be a total order.
    """
    if k is None:
        return global_rank(df, order_by, rank)
    if k <= 0:
        return df.limit(0).withColumn(rank, F.lit(None).cast("int"))
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int, rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group with a 1-based ``rank``.

    Spark inserts a partial group limit before the shuffle, so each task sends
    at most k rows per group, however large a group is.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def rank_all(df: DataFrame, order_by: Sequence[Column], rank: str = "rank", group_by: Sequence[str] = ()) -> DataFrame:
    """1-based ``rank`` of every row within ``group_by`` in ``order_by`` order (a total order).

    With groups this is a partitioned window. Without, the table is ranked by
    :func:`global_rank`, so no single task sees the whole table.
    """
    if not group_by:
        return global_rank(df, order_by, rank)
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w).cast("int"))


def global_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    rank: str = "rank",
    partitions: int | None = None,
    rank_type: str = "int",
) -> DataFrame:
    """1-based ``rank`` of every row in ``order_by`` order (a total order), computed in parallel.

    The table is range-partitioned on the order and written with its
    partition index, which fixes the sampled range bounds once; a partition
    holds only rows that sort after every row of the partitions before it.
    Per-partition row counts (at most ``partitions`` rows, so a proven size
    for a broadcast) are prefix-summed, and each partition numbers its own
    rows. ``rank_type`` is ``int`` by default; pass ``bigint`` for tables
    that can exceed 2**31 rows.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_dir(spark, "ranked")
    df.repartitionByRange(partitions, *order_by).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_part").orderBy(*order_by)
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(rank, (F.col("_off") + F.row_number().over(within)).cast(rank_type))
        .drop("_part", "_off")
    )


def arg_max(df: DataFrame, score: str, order_by: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The row with the greatest ``score``; on a tie the last in ``order_by`` order wins.

    One aggregation with ``max_by`` over a struct key, combined map-side.
    """
    cols = [c for c in df.columns if c not in by]
    key = F.struct(F.col(score), *[F.col(c) for c in order_by])
    best = df.groupBy(*by).agg(F.max_by(F.struct(*cols), key).alias("_best"))
    return best.filter(F.col("_best").isNotNull()).select(*by, "_best.*")


def arg_min(df: DataFrame, score: Column, order_by: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """The row with the smallest ``score``; on a tie the first in ``order_by`` order wins."""
    cols = [c for c in df.columns if c not in by]
    key = F.struct(score, *[F.col(c) for c in order_by])
    best = df.groupBy(*by).agg(F.min_by(F.struct(*cols), key).alias("_best"))
    return best.filter(F.col("_best").isNotNull()).select(*by, "_best.*")
