"""Choosing labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for evaluation: the CRC-32 of its id's decimal text is divisible by 5.

    A null id counts as the empty text, whose CRC is 0.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows_per_class`` documents of each class.

    Documents kept for evaluation and null labels are left out; an id with
    several labels takes the largest, and one with several texts the text with
    the smallest hash. The choice does not depend on the order of rows, so it
    is the same in every run. The ids are few enough to be broadcast, and the
    texts never cross the network but for the chosen ones.
    """
    known = labels.filter(~held_out() & F.col(label).isNotNull()).groupBy("doc_id").agg((F.max(label) > 0).cast("int").alias("label"))
    chosen = [known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for value in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    one_each = rows.groupBy("doc_id", "label").agg(F.min(F.struct(F.xxhash64("text").alias("hash"), "text")).alias("_first"))
    return one_each.select("doc_id", "_first.text", "label")
