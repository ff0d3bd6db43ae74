"""The tree of shared conversation beginnings, with totals of every subtree.

Conversations that start with the same turns share a path from the root, so a
model needs to read those turns only once. Totals of subtrees come from an
Euler tour: each node is entered and left once, and the tour visits all nodes
below it in between. The tour is a linked list of these steps. It is ranked by
shortening the stretches that lie in one part of the nodes, then by doubling the
jumps between stretches. With every step's place known, a subtree's total is the
difference of two running sums.

Nodes are known by their smallest conversation and their depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import map_arrow, ship_package
from quarry.llm.spread import join_spread
from quarry.operators.asof import carry_last
from quarry.operators.numbering import index_rows
from quarry.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Rows of one conversation that a task handles at a time.
BLOCK = 1 << 14
NODE = ["conv_id", "depth"]


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node where each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` lists each
    ``conv_id`` (repeats do not matter), so that those without turns are known.
    Turns are taken in order of ``turn``, nulls first; equal ones come in a fixed
    order that depends on their contents. Null roles and texts are empty, rows
    with a null ``conv_id`` are left out, and other columns are ignored.

    The first table has, for each distinct beginning of ``depth`` turns,
    ``conv_id`` (its smallest conversation), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``. The last two are
    totals of the subtree: nodes without children, and words that need not be
    read again because several conversations share them. The root has depth 0.
    The second table has ``end_id`` and the ``conv_id`` and ``depth`` of its last node.
    Without conversations both are empty.
    """
    known = conversations.filter("conv_id is not null").select("conv_id").distinct()
    steps = materialize(_prefixes(turns), "prefixes")
    beginnings = steps.groupBy("depth", "sum_a", "sum_b").agg(F.min("conv_id").alias("node_id"), F.count(F.lit(1)).alias("n_convs"))
    steps = materialize(join_spread(steps, beginnings, ["depth", "sum_a", "sum_b"], "conv_id").select("conv_id", "depth", "last", "words", "node_id", "n_convs"), "steps")

    root_id = F.lit(known.agg(F.min("conv_id")).first()[0]).cast("bigint")
    depth, nothing = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    above = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node_id").alias("parent_conv_id"))
    below = steps.filter("conv_id = node_id").join(above, NODE, "left")
    below = below.select(*NODE, F.coalesce("parent_conv_id", root_id).alias("parent_conv_id"), "n_convs", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    root = known.agg(F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0")
    nodes = below.unionByName(root.select(root_id.alias("conv_id"), depth.alias("depth"), nothing.alias("parent_conv_id"), "n_convs", depth.alias("saved")))

    ended = steps.filter("last").select(F.col("conv_id").alias("end_id"), F.col("node_id").alias("conv_id"), "depth")
    turnless = known.withColumnRenamed("conv_id", "end_id").join(ended, "end_id", "left_anti")
    ends = ended.unionByName(turnless.select("end_id", root_id.alias("conv_id"), depth.alias("depth")))
    return subtree_sums(nodes), ends


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with its ``depth`` from 1, its words, and two sums over hashes of all turns so far.

    Equal sums at equal depth mean equal beginnings; together they have over 128 bits.
    """
    filled = turns.filter("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    hashed = filled.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"), F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("words"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    numbered = index_rows(hashed, [F.col("turn"), F.col("a"), F.col("b")], {"_block": block}, "place", ["conv_id"])
    length = numbered.groupBy("conv_id").agg(F.count(F.lit(1)).alias("length"))
    numbered = join_spread(numbered, length, ["conv_id"], "place")
    placed = numbered.withColumns({"sum_a": F.xxhash64("place", "a", "b").cast("decimal(20,0)"), "sum_b": F.xxhash64("b", "a", "place").cast("decimal(20,0)")})
    summed = running_sums(placed, ["conv_id"], "place", ["sum_a", "sum_b"], BLOCK)
    return summed.select("conv_id", (F.col("place") + 1).cast("bigint").alias("depth"), (F.col("place") + 1 == F.col("length")).alias("last"), "words", "sum_a", "sum_b")


def running_sums(df: DataFrame, by: Sequence[str], place: str, values: Sequence[str], block: int) -> DataFrame:
    """Replace each of ``values`` by its sum up to and including the row, in order of the gap-free number ``place``.

    A task adds up ``block`` places of a group at a time.
    """
    keys = [*by, "_block"]
    placed = df.withColumn("_block", F.floor(F.col(place) / block))
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])
    offsets = totals.select(*keys, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values])
    inside = Window.partitionBy(*keys).orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    local = placed.withColumns({v: F.sum(v).over(inside) for v in values})
    return local.join(offsets, keys).withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(df.columns)


def subtree_sums(nodes: DataFrame) -> DataFrame:
    """Add children, leaves and saved words of each subtree to ``conv_id, depth, parent_conv_id, n_convs, saved``."""
    # Nodes of one conversation lie together, so most steps of the tour stay within a part.
    sorted_nodes = nodes.repartitionByRange(*NODE).sortWithinPartitions(*NODE)
    nodes = materialize(sorted_nodes.withColumn("id", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("id").alias("parent"))
    children = join_spread(nodes.filter("depth > 0"), parents, ["parent_conv_id", "depth"], "id")
    backwards = children.select("id", "parent", F.bitwise_not("conv_id").alias("back"))
    siblings = carry_last(backwards, ["parent"], ["back"], F.shiftright("back", 14), F.col("id"), "sibling")
    brood = children.groupBy("parent").agg(F.min_by("id", "conv_id").alias("child"), F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent", "id")
    linked = materialize(nodes.join(siblings.drop("back"), "id", "left").join(brood, "id", "left").fillna(0, ["n_children"]), "linked")

    # Step 2 * id enters a node and step 2 * id + 1 leaves it.
    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    leaf = (F.col("n_children") == 0).cast("bigint")
    zero = F.lit(0).cast("bigint")
    both = F.array(
        F.struct(enter.alias("step"), F.coalesce(F.col("child") * 2, leave).alias("next"), leaf.alias("n_leaves"), F.col("saved").cast("bigint").alias("saved_tokens")),
        F.struct(leave.alias("step"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next"), zero.alias("n_leaves"), zero.alias("saved_tokens")),
    )
    tour = linked.select(F.explode(both).alias("_step")).select("_step.*")
    placed = rank_list(tour)
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = -(-2 * nodes.count() // parts) or 1
    sums = running_sums(placed.select("step", "place", "n_leaves", "saved_tokens", F.col("n_leaves").alias("own_leaves"), F.col("saved_tokens").alias("own_tokens")), [], "place", ["n_leaves", "saved_tokens"], block)
    # Both sums only grow along the tour: the difference from before entering to after leaving is the subtree's.
    totals = sums.groupBy(F.shiftright("step", 1).alias("id")).agg(
        (F.max("n_leaves") - F.min(F.col("n_leaves") - F.col("own_leaves"))).alias("n_leaves"),
        (F.max("saved_tokens") - F.min(F.col("saved_tokens") - F.col("own_tokens"))).alias("saved_tokens"),
    )
    return linked.join(totals, "id").select(*NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def rank_list(steps: DataFrame) -> DataFrame:
    """Add ``place``, from 0, to the rows of one linked list of ``step`` and ``next`` (null at its end).

    Stretches within a part of the steps are shortened to one jump each. The
    jumps are then doubled until all lead to the end; each round is written.
    """
    ship_package(steps.sparkSession.sparkContext)
    part = F.shiftright("step", 34)
    stretches = materialize(steps.select("step", "next", part.alias("part")).groupBy("part").applyInArrow(_stretches, "step bigint, next bigint, head bigint, offset bigint, tail boolean"), "stretches")
    jumps = materialize(stretches.filter("tail").select("head", "next", (F.col("offset") + 1).alias("length")), "jumps")
    while not (going := jumps.filter("next is not null")).isEmpty():
        further = jumps.select(F.col("head").alias("next"), F.col("next").alias("next2"), F.col("length").alias("length2"))
        doubled = going.join(further, "next").select("head", F.col("next2").alias("next"), (F.col("length") + F.col("length2")).alias("length"))
        jumps = materialize(doubled.unionByName(jumps.filter("next is null")), "jumps")
    total = jumps.agg(F.max("length")).first()[0] or 0
    starts = jumps.select("head", (total - F.col("length")).alias("start"))
    places = stretches.join(starts, "head").select("step", (F.col("start") + F.col("offset")).alias("place"))
    return steps.join(places, "step")


def _stretches(table: pa.Table) -> pa.Table:
    """For each step the first one of its stretch within the table, and how far it is from there."""
    step = table["step"].to_numpy()
    order = np.argsort(step)
    step = step[order]
    following = table["next"].take(pa.array(order))
    target = following.fill_null(-1).to_numpy()
    at = np.minimum(np.searchsorted(step, target), len(step) - 1)
    here = step[at] == target
    # Jump backwards, twice as far each time, until every step has reached its head.
    head, offset = np.arange(len(step)), np.zeros(len(step), np.int64)
    head[at[here]], offset[at[here]] = np.flatnonzero(here), 1
    while (offset[head] > 0).any():
        offset, head = offset + offset[head], head[head]
    return pa.table({"step": step, "next": following, "head": step[head], "offset": offset, "tail": ~here})


def digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: the hash of its ``end_id`` as decimal numbers, ascending and joined by commas.

    Numbers are joined piece by piece in many tasks, and the pieces of a node are
    hashed one after the other, so no task holds a whole node.
    """
    placed = ends.repartitionByRange(*NODE, "end_id").sortWithinPartitions(*NODE, "end_id")

    def join_ids(batches):
        for batch in batches:
            conv, depth, ids = (batch[c].to_numpy() for c in (*NODE, "end_id"))
            first = np.flatnonzero(np.concatenate((np.ones(min(1, len(ids)), bool), (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1]))))
            texts = [",".join(map(str, part.tolist())) for part in np.split(ids, first[1:])] if len(ids) else []
            yield pa.RecordBatch.from_arrays([pa.array(conv[first]), pa.array(depth[first]), pa.array(ids[first]), pa.array(texts, pa.string())], names=[*NODE, "first", "ids"])

    pieces = map_arrow(placed.select(*NODE, "end_id"), join_ids, "conv_id bigint, depth bigint, first bigint, ids string")

    def hash_pieces(batches):
        node, running = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids")), strict=True):
                if (conv, depth) == node:
                    running.update(b",")
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (conv, depth), hashlib.sha256()
                running.update(ids.encode())
            yield _rows(done)
        if node:
            yield _rows([(*node, running.hexdigest())])

    return map_arrow(pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first"), hash_pieces, "conv_id bigint, depth bigint, ends_sha256 string")


def _rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*done, strict=True)) or [()] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True)], names=[*NODE, "ends_sha256"])
