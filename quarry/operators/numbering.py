"""Gap-free positions in a global order, computed without a single-task window.

A plain ``row_number()`` over an unpartitioned window moves every row into
one task. Instead, rows are cut into order-preserving buckets; only the small
table of bucket counts is prefix-summed, and each bucket numbers its own rows.
When equal keys are interchangeable, positions are rebuilt from per-key
counts instead, so even a key holding a third of all rows is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.workspace import fresh_dir

# Rows of one position run handed to a single generator row; bounds task size.
RUN_PIECE = 1 << 16


def index_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    buckets: Mapping[str, Column],
    name: str = "pos",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: each row's zero-based, gap-free position in ``order_by`` order.

    ``buckets`` are non-null columns that coarsen the order: every row of a
    smaller bucket (compared in the given column order, ascending) sorts
    before every row of a larger one, e.g. ``file_name`` and
    ``line_no div 65536``. Positions restart for each ``group_by`` value.
    Ties inside a bucket are numbered in an arbitrary order.
    """
    bucket_names = list(buckets)
    keys = [*group_by, *bucket_names]
    keyed = df.withColumns(dict(buckets))
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sums_before(counts, bucket_names, "_n", "_off", group_by).drop("_n")
    within = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        keyed.join(offsets, keys)
        .withColumn(name, F.col("_off") + F.row_number().over(within) - 1)
        .drop("_off", *bucket_names)
    )


def sums_before(df: DataFrame, order_by: Sequence[Column | str], n: str, name: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the sum of ``n`` over all rows before each one in ``order_by`` order.

    ``order_by`` must be a total order within ``group_by``. The rows are
    range-partitioned and written with their partition index, which fixes the
    sampled bounds. Partition totals are summed first, one row per partition
    (and group), then each partition adds up its own rows.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "running")
    placed = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *group_by, *order_by).withColumn("_part", F.spark_partition_id())
    placed.write.parquet(path)
    placed = spark.read.schema(placed.schema).parquet(path)
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*group_by, "_part").agg(F.sum(n).alias("_sum"))
    offsets = totals.select(*group_by, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*group_by, "_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_local", F.coalesce(F.sum(n).over(inside), F.lit(0)))
        .join(offsets, [*group_by, "_part"])
        .withColumn(name, F.col("_earlier") + F.col("_local"))
        .drop("_part", "_earlier", "_local")
    )


def expand_runs(starts: DataFrame, n: str = "n", name: str = "pos", spread: int | None = None) -> DataFrame:
    """One row per copy of each key, with positions ``_start .. _start + n - 1``.

    Runs are first cut into pieces of at most :data:`RUN_PIECE` rows. The
    small piece table is range-partitioned on its first position over
    ``spread`` partitions and sorted, so a key with a huge count is generated
    by many tasks, and partition i holds positions below those of partition
    i + 1: the generated rows come out globally sorted by position without a
    sort of the generated rows themselves.
    """
    spark = starts.sparkSession
    if spread is None:
        spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = (
        starts.withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(n) - 1) / RUN_PIECE).cast("bigint"))))
        .withColumn("_from", F.col("_start") + F.col("_piece") * RUN_PIECE)
        .withColumn("_len", F.least(F.lit(RUN_PIECE), F.col(n) - F.col("_piece") * RUN_PIECE))
        .repartitionByRange(spread, "_from")
        .sortWithinPartitions("_from")
    )
    return (
        pieces.withColumn("_step", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_len").cast("bigint") - 1)))
        .withColumn(name, F.col("_from") + F.col("_step"))
        .drop("_piece", "_from", "_len", "_step", "_start", n)
    )


def positions_by_value(
    df: DataFrame,
    order_by: Sequence[Column],
    key_cols: Sequence[str],
    name: str = "pos",
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Gap-free positions for rows whose equal keys are interchangeable.

    The rows are reduced to ``(key, n)`` with a map-side combine, run starts
    are prefix-summed, and the rows are generated back from the runs. The
    result has the same multiset of ``key_cols`` as ``df``.
    """
    counts = df.groupBy(*group_by, *key_cols).agg(F.count(F.lit(1)).alias("_n"))
    starts = sums_before(counts, order_by, "_n", "_start", group_by)
    return expand_runs(starts, n="_n", name=name)
