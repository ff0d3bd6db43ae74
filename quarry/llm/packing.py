"""Packing documents into fixed-length training sequences.

Documents are cut into pieces of at most one sequence. The pieces are counted
by length, and shortest-pack-first packing works on that histogram alone: it
places the lengths longest first, each into the shortest pack that it still
fits, and keeps one count per packing pattern. The patterns then go back to
the pieces by rank: the r-th piece of a length takes the r-th free slot of
that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.llm.batches import extended, map_arrow, text_slices
from quarry.llm.chunk_table import byte_bpe_table, spans, with_end
from quarry.sources.workspace import materialize

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, nth bigint"


def text_pieces(df: DataFrame, tokenizer: str, sequence: int = 2048, end_id: int = 1, plain_names: bool = False) -> DataFrame:
    """Encode ``text`` and cut each document into pieces of at most ``sequence`` ids.

    A document is its ids and ``end_id``; a null or empty text has that id
    alone. All pieces but the last of a document fill a whole sequence.
    ``part`` and ``nth`` number the pieces of one length: ``nth`` counts from 0
    within ``part``. Other columns are ignored, null and repeated ids are kept.
    A special token's name in a text becomes that token, as in the library; with
    ``plain_names`` it is ordinary text, which is safer for texts from outside.
    """

    def pieces(batches):
        table, seen = byte_bpe_table(tokenizer, plain_names), np.zeros(sequence + 1, np.int64)
        for rows in text_slices(batches, "text"):
            ids, tokens = with_end(*table.encode(rows.column("text")), end_id)
            cuts = -(-tokens // sequence)
            doc = np.repeat(np.arange(len(tokens)), cuts)
            start = spans(np.zeros(len(cuts), np.int64), cuts) * sequence
            length = np.minimum(sequence, tokens[doc] - start)
            data, at = memoryview(ids.astype("<u4")).cast("B"), 4 * np.concatenate(([0], np.cumsum(length)))
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]

            order = np.argsort(length, kind="stable")
            same = np.searchsorted(length[order], length[order])
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - same + seen[length[order]]
            seen += np.bincount(length, minlength=sequence + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(doc)),
                    *map(pa.array, (start, length, np.array(crc, np.int64), tokens[doc])),
                    pa.array(np.full(len(doc), TaskContext.get().partitionId(), np.int32)),
                    pa.array(nth),
                ],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"],
            )

    return map_arrow(df.select(F.col("doc_id").cast("bigint"), "text"), pieces, PIECE_SCHEMA)


def shortest_pack_first(histogram: dict[int, int], sequence: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns ``(count, lengths)`` that hold all pieces of ``histogram``.

    Work and patterns depend on the number of distinct lengths, not of pieces.
    """
    packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left, changed = histogram[length], []
        for filled in range(length, sequence - length + 1):
            while left and packs[filled]:
                count, lengths = packs[filled].pop()
                used = min(count, left)
                left -= used
                changed.append((used, (*lengths, length)))
                if count > used:
                    packs[filled].append((count - used, lengths))
            if not left:
                break
        # Several pieces of this length may share a pack.
        while changed:
            count, lengths = changed.pop()
            if left and sum(lengths) + length <= sequence:
                used = min(count, left)
                left -= used
                changed.append((used, (*lengths, length)))
                count -= used
            if count:
                packs[sum(lengths)].append((count, lengths))
        per_pack = sequence // length
        for count, pieces in ((left // per_pack, per_pack), (1, left % per_pack)):
            if count and pieces:
                packs[pieces * length].append((count, (length,) * pieces))
    return [pattern for filled in sorted(packs, reverse=True) for pattern in packs[filled]]


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows ``(length, first rank, first sequence, offset)``, sorted: where runs of equally long pieces go."""
    ranks, rows, sequence = defaultdict(int), [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, sequence: int = 2048) -> DataFrame:
    """Give each piece its ``sequence_id`` and its ``offset`` there.

    ``pieces`` has ``length`` from 1 to ``sequence`` and the numbering ``part``
    and ``nth`` of :func:`text_pieces`; other columns are kept. Sequences are
    filled from offset 0 without gaps, and only their ends are padded. The
    driver sees one count per length, at most ``sequence`` rows.
    """
    stored = materialize(pieces, "pieces")
    per_part = stored.groupBy("length", "part").agg(F.count(F.lit(1)).alias("_n"))
    histogram = {row["length"]: row["n"] for row in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = slots(shortest_pack_first(histogram, sequence))

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_part.select("length", "part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    ranked = stored.join(ranks, ["length", "part"]).withColumn("_rank", F.col("_first") + F.col("nth")).drop("part", "nth", "_first")

    # Slots are found by (length, rank) in one sorted key.
    first = np.searchsorted(plan[:, 0], np.arange(sequence + 2))

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            slot = np.empty(len(length), np.int64)
            for value in np.unique(length):
                here, own = length == value, plan[first[value] : first[value + 1], 1]
                slot[here] = first[value] + np.searchsorted(own, rank[here], side="right") - 1
            found = plan[slot]
            kept = [name for name in batch.schema.names if name != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])],
                names=[*kept, "sequence_id", "offset"],
            )

    schema = extended(ranked.drop("_rank"), {"sequence_id": LongType(), "offset": LongType()})
    return map_arrow(ranked, place, schema)
