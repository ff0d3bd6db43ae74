"""Keyed merges of counter tables: merge-sum and idempotent batch upserts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.workspace import path_exists


def merge_sum(left: DataFrame, right: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keys of both sides, values added on shared keys, a missing side counting 0.

    A full outer join in meaning, built as a union and one 64-bit sum so a
    hot key is combined map-side instead of being joined row by row.
    """
    both = left.select(key, F.col(value).cast("bigint").alias(value)).unionByName(
        right.select(key, F.col(value).cast("bigint").alias(value))
    )
    return both.groupBy(key).agg(F.sum(value).alias(value))


def merge_counts(left: DataFrame, right: DataFrame, key: str, n: str = "n", names: tuple[str, str] = ("n_a", "n_b")) -> DataFrame:
    """Per key: the left count, the right count (0 when absent) and their sum ``n``."""
    tagged = left.select(key, F.col(n).alias(names[0]), F.lit(0).cast("bigint").alias(names[1])).unionByName(
        right.select(key, F.lit(0).cast("bigint").alias(names[0]), F.col(n).alias(names[1]))
    )
    merged = tagged.groupBy(key).agg(F.sum(names[0]).alias(names[0]), F.sum(names[1]).alias(names[1]))
    return merged.withColumn(n, F.col(names[0]) + F.col(names[1]))


class CounterStore:
    """A stored ``(key, value)`` counter table that batches are folded into once.

    All new batches together make one new version of the table, and then one
    entry each in a ledger. Batches already in the ledger are left out, so a
    retried or repeated run changes nothing; a run that stopped between the
    two writes simply redoes its batches.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = "key", value: str = "value"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.value = value

    def applied(self) -> DataFrame:
        """The ledger: ``batch`` ids, the ``version`` that holds them and its number ``seq``."""
        schema = "batch bigint, version string, seq int"
        if not path_exists(self.spark, f"{self.root}/applied"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/applied")

    def table(self) -> DataFrame:
        """The current counter table (empty before any batch)."""
        latest = self.applied().orderBy(F.col("seq").desc()).first()
        if latest is None:
            return self.spark.createDataFrame([], f"{self.key} bigint, {self.value} bigint")
        return self.spark.read.parquet(latest["version"])

    def apply(self, batch_id: int, updates: DataFrame) -> bool:
        """Fold one batch of ``(key, value)`` updates in; False if it was applied before."""
        if not self.applied().filter(F.col("batch") == batch_id).isEmpty():
            return False
        ids = self.spark.createDataFrame([(int(batch_id),)], "batch bigint")
        self._fold(updates, ids)
        return True

    def apply_all(self, batches: DataFrame, batch_col: str = "batch") -> DataFrame:
        """Fold all new batches of a ``(batch, key, value)`` table in; return the table."""
        rows = batches.select(F.col(batch_col).cast("bigint").alias("batch"), self.key, self.value)
        fresh = rows.join(self.applied().select("batch"), "batch", "left_anti")
        if not fresh.isEmpty():
            self._fold(fresh, fresh.select("batch").distinct())
        return self.table()

    def _fold(self, updates: DataFrame, ids: DataFrame) -> None:
        """Write the next version with ``updates`` added, then record the batch ``ids``."""
        seq = (self.applied().agg(F.max("seq")).first()[0] or 0) + 1
        version = f"{self.root}/versions/{uuid.uuid4().hex}"
        merge_sum(self.table(), updates, self.key, self.value).write.parquet(version)
        ids.select("batch", F.lit(version).alias("version"), F.lit(seq).alias("seq")).write.mode("append").parquet(f"{self.root}/applied")
