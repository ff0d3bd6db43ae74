"""SimHash fingerprints and the groups of documents whose fingerprints are close.

Candidates come from a hierarchical index in Gray order. Fingerprints are cut
into :data:`BANDS` bit ranges. Two that differ in at most ``distance`` bits
agree on some ``BANDS - distance`` ranges, so each fingerprint is filed once
under every choice of that many ranges. Within such a file, fingerprints are
sorted by Gray rank, which puts those with shared bit patterns side by side.
Neighbours form groups, and groups of groups; each keeps the bits that all
its members share. Comparing two groups on their shared bits gives a lower
bound of every distance between them, and a pair of groups whose differences
add up to more than ``distance`` is dropped whole. So is a pair whose members
are known to be connected already.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quarry.llm.batches import extended, map_arrow, text_slices, texts_of
from quarry.llm.components import connected_components
from quarry.sources.workspace import materialize

SEED = 42
BANDS = 6
FANOUT = 16
# Pairs of groups that are opened at a time, which bounds memory.
FRONTIER = 1 << 14
LANES = np.uint64(0x0001000100010001)


def fingerprints(df: DataFrame, shingle: int = 4, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the 64-bit SimHash of each text as a bigint ``name``.

    Letters A to Z are lower-cased, words are runs of anything but ASCII white
    space, and shingles are ``shingle`` consecutive words, repeats included. A
    bit is 1 if it is set in over half of the shingles' XXH64 hashes. A
    shorter text is one shingle; a null text or one without words has
    fingerprint 0. A column called ``name`` is replaced.
    """
    kept = df.drop(name)

    def run(batches):
        for part in text_slices(batches, text):
            hashes, counts = [], []
            for value in texts_of(part, text):
                found = _shingle_hashes(value, shingle)
                hashes += found
                counts.append(len(found))
            prints = majority_bits(np.array(hashes, np.uint64), np.array(counts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(prints)], names=[*part.schema.names, name])

    return map_arrow(kept, run, extended(kept, {name: LongType()}))


def _shingle_hashes(text: str, shingle: int) -> list[int]:
    words = text.encode().lower().split()
    if not words:
        return []
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: max(0, len(words) - shingle)].tolist()]
    return [hashed(joined[a:b], SEED) for a, b in zip(starts, (ends[min(shingle, len(words)) - 1 :] - 1).tolist(), strict=True)]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes the bits set in over half of them; 0 for an empty run."""
    # Four 16-bit counters are added in one word, so runs are cut before they overflow.
    most = 0xFFFF
    cuts = -(-counts // most)
    doc = np.repeat(np.arange(len(counts)), cuts)
    first = np.cumsum(counts) - counts
    starts = first[doc] + (np.arange(len(doc)) - (np.cumsum(cuts) - cuts)[doc]) * most
    ones = np.zeros((len(counts), 64), np.int64)
    if len(starts):
        for bit in range(16):
            added = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, starts)
            for lane in range(4):
                np.add.at(ones[:, 16 * lane + bit], doc, ((added >> np.uint64(16 * lane)) & np.uint64(most)).astype(np.int64))
    bits = (2 * ones > counts[:, None]).astype(np.uint64)
    return np.bitwise_or.reduce(bits << np.arange(64, dtype=np.uint64), axis=1)


def near_groups(df: DataFrame, distance: int = 4, fingerprint: str = "fingerprint", doc_id: str = "doc_id") -> DataFrame:
    """Add the group of each document over links of at most ``distance`` bits.

    ``component_id`` is the smallest ``doc_id`` of the group, null if all its
    ids are null, and ``component_print`` the smallest fingerprint. Equal
    fingerprints are linked, so all copies of a text share one entry of the
    index. Columns with these names are replaced.
    """
    docs = df.drop("component_id", "component_print")
    distinct = materialize(docs.groupBy(fingerprint).agg(F.min(doc_id).alias("_least")).withColumnRenamed(fingerprint, "_print"), "fingerprints")
    roots = connected_components(close_pairs(distinct.select("_print"), distance))
    rooted = distinct.join(roots, distinct["_print"] == roots["node"], "left").select("_print", "_least", F.coalesce("root", "_print").alias("_root"))
    least = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    groups = rooted.join(least, "_root").select("_print", "component_id", F.col("_root").alias("component_print"))
    return docs.join(groups, docs[fingerprint] == groups["_print"]).drop("_print")


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one bigint column ``_print`` without repeats. The links
    connect what all close pairs would connect, but a dense group gets one
    link per member and file instead of all its pairs.
    """
    if not 0 < distance < BANDS:
        raise ValueError(f"distance must be from 1 to {BANDS - 1}")
    edges = [64 * i // BANDS for i in range(BANDS + 1)]
    bands = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(kept) for kept in combinations(bands, BANDS - distance)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    keys = F.array(*[F.struct(F.lit(i).cast("tinyint").alias("_file"), F.col("_print").bitwiseAND(F.lit(m)).alias("_key")) for i, m in enumerate(signed)])
    filed = prints.select("_print", F.explode(keys).alias("_at")).select("_at._file", "_at._key", "_print")
    # Copies of a key are together and in order, so a task holds one file at a time.
    sorted_files = filed.repartition("_file", "_key").sortWithinPartitions("_file", "_key")

    def link(batches):
        for file, key, values in _whole_keys(batches):
            a, b = links(file, key, values, distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return map_arrow(sorted_files, link, "a bigint, b bigint")


def _whole_keys(batches):
    """Regroup sorted batches so that no ``(_file, _key)`` is spread over two of them."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        file, key, values = (batch.column(c).to_numpy() for c in ("_file", "_key", "_print"))
        if not len(key):
            continue
        changes = np.flatnonzero((file[1:] != file[:-1]) | (key[1:] != key[:-1])) + 1
        if held and (held[-1][0][-1], held[-1][1][-1]) != (file[0], key[0]):
            changes = np.concatenate(([0], changes))
        if len(changes):
            cut = changes[-1]
            held.append([file[:cut], key[:cut], values[:cut]])
            yield [np.concatenate(column) for column in zip(*held, strict=True)]
            held = []
            file, key, values = file[cut:], key[cut:], values[cut:]
        held.append([file, key, values])
    if held:
        yield [np.concatenate(column) for column in zip(*held, strict=True)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def links(file: np.ndarray, key: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links from each fingerprint to a representative of those it is connected to within its key."""
    codes = values.view(np.uint64)
    order = np.lexsort((gray_rank(codes), key, file))
    codes, file, key = codes[order], file[order], key[order]
    starts = np.concatenate(([True], (file[1:] != file[:-1]) | (key[1:] != key[:-1])))
    group = np.cumsum(starts) - 1
    shared = np.bincount(group)[group] > 1
    codes, group = codes[shared], group[shared]
    if not len(codes):
        return codes, codes
    index = GrayIndex(codes, group, distance)
    index.connect()
    linked = index.root != np.arange(len(codes))
    return codes[linked], codes[index.root[linked]]


class GrayIndex:
    """Groups of neighbouring fingerprints in Gray order with the bits that their members share.

    Level 0 holds the fingerprints. A node above covers up to :data:`FANOUT`
    nodes of one key; ``fixed`` are its shared bits and ``pattern`` their values.
    """

    def __init__(self, codes: np.ndarray, group: np.ndarray, distance: int):
        self.distance = distance
        self.root = np.arange(len(codes))
        self.levels = [{"pattern": codes, "fixed": np.full(len(codes), ~np.uint64(0)), "group": group, "first": np.arange(len(codes)), "last": np.arange(len(codes))}]
        while len(np.unique(self.levels[-1]["group"])) < len(self.levels[-1]["group"]):
            self.levels.append(self._above(self.levels[-1]))

    @staticmethod
    def _above(below: dict) -> dict:
        group = below["group"]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        first = np.flatnonzero(place % FANOUT == 0)
        ones = np.bitwise_and.reduceat(below["pattern"] & below["fixed"], first)
        zeros = np.bitwise_and.reduceat(~below["pattern"] & below["fixed"], first)
        children = np.diff(np.append(first, len(group)))
        return {
            "pattern": ones,
            "fixed": ones | zeros,
            "group": group[first],
            "first": below["first"][first],
            "last": below["last"][first + children - 1],
            "child": first,
            "children": children,
        }

    def connect(self) -> None:
        """Join all fingerprints of a key that a chain of close ones connects."""
        # Neighbours in Gray order are often close; joining them first spares most comparisons.
        group, codes = self.levels[0]["group"], self.levels[0]["pattern"]
        for step in (1, 2, 3):
            near = np.flatnonzero((group[step:] == group[:-step]) & (np.bitwise_count(codes[step:] ^ codes[:-step]) <= self.distance))
            self._join(near, near + step)
        top = len(self.levels) - 1
        nodes = np.arange(len(self.levels[top]["group"]))
        stack = [(top, nodes[i : i + FRONTIER], nodes[i : i + FRONTIER], np.zeros(len(nodes[i : i + FRONTIER]), np.uint8)) for i in range(0, len(nodes), FRONTIER)]
        while stack:
            level, u, v, apart = stack.pop()
            open_pair = ~self._connected(self.levels[level], u, v)
            u, v, apart = u[open_pair], v[open_pair], apart[open_pair]
            if level == 0:
                self._join(u, v)
                continue
            u, v, apart = self._children(level, u, v, apart)
            stack += [(level - 1, u[i : i + FRONTIER], v[i : i + FRONTIER], apart[i : i + FRONTIER]) for i in range(0, len(u), FRONTIER)]

    def _children(self, level: int, u: np.ndarray, v: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of children that may hold close fingerprints, with their differences so far."""
        node, below = self.levels[level], self.levels[level - 1]
        lanes = np.arange(FANOUT)
        left = node["child"][u][:, None, None] + lanes[None, :, None]
        right = node["child"][v][:, None, None] + lanes[None, None, :]
        there = (lanes[None, :, None] < node["children"][u][:, None, None]) & (lanes[None, None, :] < node["children"][v][:, None, None])
        pair, a, b = np.nonzero(there & (left <= right))
        left, right = node["child"][u][pair] + a, node["child"][v][pair] + b
        # Bits that both parents share were counted above; the children add those that they share besides.
        counted = (node["fixed"][u] & node["fixed"][v])[pair]
        added = (below["pattern"][left] ^ below["pattern"][right]) & below["fixed"][left] & below["fixed"][right] & ~counted
        apart = apart[pair] + np.bitwise_count(added)
        near = apart <= self.distance
        return left[near], right[near], apart[near]

    def _connected(self, nodes: dict, u: np.ndarray, v: np.ndarray) -> np.ndarray:
        """Whether both nodes lie within one known component."""
        mixed = np.concatenate(([0], np.cumsum(self.root[1:] != self.root[:-1])))
        pure = (mixed[nodes["last"]] == mixed[nodes["first"]])
        return pure[u] & pure[v] & (self.root[nodes["first"][u]] == self.root[nodes["first"][v]])

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        while len(a):
            x, y = root[a], root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root[:] = root[root]
