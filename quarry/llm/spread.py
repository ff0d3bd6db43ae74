"""Joins whose hot keys are shared by many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that share the rows of one key.
SPREAD = 64


def join_spread(df: DataFrame, facts: DataFrame, keys: Sequence[str], spread_by: str) -> DataFrame:
    """``df.join(facts, keys)`` for ``facts`` with one row per key, however many rows of ``df`` share a key.

    Rows of a key are dealt into :data:`SPREAD` parts by the hash of ``spread_by``,
    and each part that exists gets its own copy of the fact.
    """
    placed = df.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)))
    parts = placed.select(*keys, "_part").distinct().join(facts, list(keys))
    return placed.join(parts, [*keys, "_part"]).drop("_part")
