"""From raw documents to packed training sequences, in five stages.

Toxic documents go, then low-quality ones; passages that repeat across
documents are cut out; one document of each near-duplicate group stays; the
rest is packed into sequences. Every stage is written and read back before the
next one starts, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import line_chunks, quality_rules, toxicity
from quarry.llm.queries import group_table, pack_table
from quarry.sources.tables import read_table
from quarry.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5, from a model of the folder's labelled documents."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, name="_toxicity").filter("_toxicity < 0.5").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judge(docs).filter("kept").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one holds; ``n_chars`` follows the new text."""
    cut = line_chunks.remove_repeated_passages(docs)
    length = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group.

    A null id comes after all others, and repeated rows leave one row.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = group_table(docs).groupBy("component_print").agg(F.min(row).alias("_row")).select("_row.doc_id", "_row.text_hash")
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(first["doc_id"]) & (hashed["_text_hash"] == first["text_hash"])
    return hashed.join(first, same, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return pack_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
