"""Token files: the ids of all documents, Simple-8b coded, in ascending id order.

A dataset is a folder of Parquet shards. A row of a shard is a block of whole
documents with their ids end to end:

* ``shard``, ``start``: the shard, and how many ids it holds before this
  block; both follow the order of the document ids
* ``doc_ids``, ``counts``: the documents of the block and their numbers of ids
* ``words``: little-endian 64-bit Simple-8b words (:mod:`quarry.llm.simple8b`)
* ``offsets``: little-endian 32-bit places of the word that begins each run of 1,024 ids
* ``escapes``: little-endian 64-bit values of more than 60 bits

Spark's own writer commits the shards, so a lost executor costs only the
tasks that it ran.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import simple8b
from quarry.llm.batches import binary_array, map_arrow, text_slices
from quarry.llm.chunk_table import byte_bpe_table, with_end

BLOCK_SCHEMA = "shard int, start bigint, doc_ids array<bigint>, counts array<bigint>, words binary, offsets binary, escapes binary"
DOCUMENT_SCHEMA = "shard int, start bigint, doc_id bigint, n_tokens bigint, ids binary"


def write_token_files(df: DataFrame, path: str, tokenizer: str, end_id: int = 0, plain_names: bool = False) -> None:
    """Encode ``text`` with the byte-level BPE file ``tokenizer`` and write token files to ``path``.

    Every document ends with ``end_id``, so a null or empty text has that id
    alone. Null ids come first; rows with equal ids are kept, ordered by a
    hash of their text, so that one id with very many rows spreads over
    several shards. Other columns are ignored. A special token's name in a text
    becomes that token, as in the library; with ``plain_names`` it is ordinary
    text, which is safer for texts from outside.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = df.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)

    def blocks(batches):
        table, start = byte_bpe_table(tokenizer, plain_names), 0
        for part in text_slices(batches, "text"):
            ids, counts = with_end(*table.encode(part.column("text")), end_id)
            coded = simple8b.encode(ids)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start": pa.array([start], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays([0, part.num_rows], part.column("doc_id")),
                    "counts": pa.ListArray.from_arrays([0, part.num_rows], pa.array(counts)),
                }
                | {name: pa.array([values.tobytes()], pa.binary()) for name, values in zip(("words", "offsets", "escapes"), coded, strict=True)}
            )
            start += len(ids)

    map_arrow(rows, blocks, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before it. ``ids`` holds
    them as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def documents(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1)
                counts = block.column("counts").flatten().to_numpy(zero_copy_only=False)
                words, offsets, escapes = (
                    np.frombuffer(block.column(name)[0].as_buffer(), kind) for name, kind in (("words", "<u8"), ("offsets", "<i4"), ("escapes", "<u8"))
                )
                ids = simple8b.decode(words, offsets, escapes, int(counts.sum())).astype("<u4")
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(np.full(len(counts), block.column("shard")[0].as_py(), np.int32)),
                        "start": pa.array(block.column("start")[0].as_py() + np.cumsum(counts) - counts),
                        "doc_id": block.column("doc_ids").flatten(),
                        "n_tokens": pa.array(counts),
                        "ids": binary_array(ids, counts),
                    }
                )

    size = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    sizes = stored.groupBy("shard").agg(F.sum(size).alias("_size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_starts = sizes.select("shard", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    # One row per shard, so the broadcast stays small.
    return (
        map_arrow(stored, documents, DOCUMENT_SCHEMA)
        .join(F.broadcast(shard_starts), "shard")
        .select("doc_id", (F.col("_before") + F.col("start")).alias("start"), "n_tokens", "ids")
    )
