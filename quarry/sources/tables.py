"""Readers for the parquet tables the jobs run on.

Each table is one parquet dataset named ``<folder>/<name>.parquet``. Readers
return lazy scans, so Catalyst prunes columns and pushes filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan the parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
