"""Counter-map jobs over ``tally_updates``: merge-sum, batch upserts and sliding sums.

``tally_updates`` holds two counter maps as ``(batch, key, value)``; a key
appears at most once per batch. Sums are 64-bit. Each ``*_SQL`` constant
states the job's result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.changes import changed_keys
from quarry.operators.combine import CounterStore, merge_sum
from quarry.operators.frames import frame_averages
from quarry.operators.numbering import index_rows
from quarry.sources import fresh_dir, read_table

MERGE_SUM_TALLIES_SQL = """
SELECT key, CAST(sum(value) AS BIGINT) AS value FROM tally_updates WHERE batch IN (1, 2) GROUP BY key
"""

UPSERT_TALLIES_SQL = "SELECT key, CAST(sum(value) AS BIGINT) AS value FROM tally_updates GROUP BY key"

MOVING_SUM_SQL = """
SELECT batch, pos, s AS window_sum, s / 3.0 AS window_avg FROM (
  SELECT batch, row_number() OVER (PARTITION BY batch ORDER BY key) - 1 AS pos,
         CAST(sum(value) OVER w AS BIGINT) AS s, count(*) OVER w AS c
  FROM tally_updates
  WINDOW w AS (PARTITION BY batch ORDER BY key ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
) WHERE c = 3
"""

TALLY_CHANGES_SQL = """
SELECT coalesce(a.key, b.key) AS key, CASE WHEN a.key IS NULL THEN 'added' WHEN b.key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.value AS old_value, b.value AS new_value
FROM (SELECT DISTINCT * FROM tally_updates WHERE batch = 1) a FULL JOIN (SELECT DISTINCT * FROM tally_updates WHERE batch = 2) b ON a.key = b.key
WHERE a.value IS DISTINCT FROM b.value OR a.key IS NULL OR b.key IS NULL
"""

# A numbering bucket holds 2**KEY_BITS consecutive keys of one batch.
KEY_BITS = 16


def _tallies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tally_updates")


def merge_sum_tallies(spark: SparkSession, folder: str) -> DataFrame:
    """Batch 1 and batch 2 merged: keys of both, values added on shared keys."""
    t = _tallies(spark, folder)
    left = t.filter(F.col("batch") == 1).select("key", "value")
    right = t.filter(F.col("batch") == 2).select("key", "value")
    return merge_sum(left, right)


def upsert_tallies(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Fold every batch, in id order, into a stored counter table under ``store_dir``.

    Batches already recorded in the store's ledger are skipped, so running
    the job again on the same store changes nothing.
    """
    store = CounterStore(spark, store_dir or fresh_dir(spark, "tally_store"))
    return store.apply_all(_tallies(spark, folder))


def moving_sum(spark: SparkSession, folder: str, width: int = 3) -> DataFrame:
    """Per batch, the sum and mean of every ``width`` consecutive values in key order.

    Rows are numbered per batch with bucketed numbering (a batch may hold
    half of all rows), then frames are summed per position bucket.
    """
    t = _tallies(spark, folder).select("batch", "key", "value")
    numbered = index_rows(
        t, [F.col("key")], {"_kb": F.shiftright(F.col("key"), KEY_BITS)}, name="pos", group_by=["batch"]
    )
    sums = frame_averages(numbered, "pos", "value", width=width, group_by=["batch"])
    return sums.select("batch", "pos", F.col("window_sum").cast("bigint").alias("window_sum"), "window_avg")


def tally_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys added, removed or given another value from batch 1, the old version, to batch 2."""
    old, new = (_tallies(spark, folder).filter(F.col("batch") == batch) for batch in (1, 2))
    return changed_keys(old, new, "key", "value")
