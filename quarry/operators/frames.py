"""Sliding sums over consecutive rows of a global order.

A window with no partition key runs in one task. Here each row carries a
gap-free position; rows are copied into position buckets so every frame
lies wholly inside the bucket of its first row, and each bucket runs an
ordinary partitioned window. A row is copied to at most
``1 + ceil((width - 1) / bucket_size)`` buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FRAME_BUCKET = 1 << 16


def frame_sums(
    df: DataFrame,
    pos: str,
    value: str,
    width: int = 3,
    group_by: Sequence[str] = (),
    bucket_size: int = FRAME_BUCKET,
) -> DataFrame:
    """Sum of ``value`` over every full frame of ``width`` consecutive positions.

    ``pos`` must be gap-free from 0 within each ``group_by`` group. Returns
    ``group_by``, ``pos`` (the frame's first position) and ``window_sum``;
    frames that would run past the last row are not returned, so ``m`` rows
    give ``m - width + 1`` frames.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    p = F.col(pos)
    first_home = F.floor(F.greatest(p - (width - 1), F.lit(0)) / bucket_size)
    last_home = F.floor(p / bucket_size)
    copies = df.select(
        *group_by, pos, value, F.explode(F.sequence(first_home, last_home)).alias("_home")
    )
    frame = Window.partitionBy(*group_by, "_home").orderBy(pos).rowsBetween(0, width - 1)
    framed = copies.select(
        *group_by,
        pos,
        "_home",
        F.sum(value).over(frame).alias("window_sum"),
        F.count(F.lit(1)).over(frame).alias("_rows"),
    )
    return framed.filter(
        (F.floor(p / bucket_size) == F.col("_home")) & (F.col("_rows") == width)
    ).select(*group_by, pos, "window_sum")


def frame_averages(
    df: DataFrame,
    pos: str,
    value: str,
    width: int = 3,
    group_by: Sequence[str] = (),
    bucket_size: int = FRAME_BUCKET,
) -> DataFrame:
    """:func:`frame_sums` plus ``window_avg``, the frame sum divided by ``width``."""
    sums = frame_sums(df, pos, value, width, group_by, bucket_size)
    return sums.withColumn("window_avg", F.col("window_sum") / F.lit(float(width)))
