"""Forests stored as node tables: levels by pointer doubling, per-tree metrics.

A forest is ``(tree_id, node_id, parent_id, kind, value)``; a root has a
null parent and ``kind`` is ``branch``, ``leaf`` or ``empty`` (a wholly empty
tree). Walking parent links one step per round would take as many rounds as
the deepest tree, which runs into the thousands. Pointer doubling replaces
each node's jump pointer with its target's jump pointer every round, so a
node at depth d is resolved after about log2(d) rounds, each one equi-join
on (tree_id, node) keys. Every round is written to the shared work folder
and read back, so lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from quarry.sources.workspace import fresh_dir, remove_own_dir

# Jump pointer given to a node whose pointer named no existing node.
MISSING = -(2**63)
# Doubling steps per written round.
STEPS = 2


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """Each node once; repeated deliveries of a node are equal in all columns."""
    return nodes.distinct()


def _double(state: DataFrame) -> DataFrame:
    """One pointer-doubling step: every moving node jumps to its target's target.

    A pointer naming no node of its tree becomes :data:`MISSING`, which the
    round checks report. Many nodes can point at one target, as in a bushy
    tree; adaptive execution splits such a join by itself.
    """
    target = state.select("tree_id", F.col("node_id").alias("jump"), F.col("jump").alias("next_jump"), F.col("dist").alias("next_dist"))
    moving = F.col("jump").isNotNull() & (F.col("jump") != MISSING)
    stepped = state.filter(moving).join(target, ["tree_id", "jump"], "left").select(
        "tree_id",
        "node_id",
        F.when(F.col("next_dist").isNull(), F.lit(MISSING)).otherwise(F.col("next_jump")).alias("jump"),
        (F.col("dist") + F.coalesce(F.col("next_dist"), F.lit(0))).alias("dist"),
    )
    return state.filter(~moving).unionByName(stepped)


def _write_round(state: DataFrame, path: str) -> dict:
    """Write one round and return, from the same job, the number of nodes, the
    longest distance of one that still moves and the first with a missing parent."""
    obs = Observation("levels")
    moving = F.col("jump").isNotNull() & (F.col("jump") != MISSING)
    state.observe(
        obs,
        F.count(F.lit(1)).alias("nodes"),
        F.max(F.when(moving, F.col("dist"))).alias("longest"),
        F.min(F.when(F.col("jump") == MISSING, F.struct("tree_id", "node_id"))).alias("orphan"),
    ).write.parquet(path)
    return obs.get


def node_levels(nodes: DataFrame) -> DataFrame:
    """Level of every distinct node: 1 at a root, one more than its parent's.

    Returns ``tree_id, node_id, level, kind, value``. Raises if a parent id
    names no node of the same tree, or if the links run in a cycle, which
    shows as soon as a node has moved further than there are nodes. Each
    written round applies two doubling steps to ids and distances alone, and
    the round's checks are observed during its write, so a round is one job.
    """
    spark = nodes.sparkSession
    base = distinct_nodes(nodes).select("tree_id", "node_id", "parent_id", "kind", "value")
    # jump: the node this one points at (null once its root is reached);
    # dist: edges from this node to jump, or to its root when jump is null.
    parent = F.col("parent_id")
    state = base.select("tree_id", "node_id", parent.alias("jump"), F.when(parent.isNull(), 0).otherwise(1).cast("bigint").alias("dist"))
    path = fresh_dir(spark, "levels")
    check = _write_round(state, path)
    while check["orphan"] is None and check["longest"] is not None:
        if check["longest"] > check["nodes"]:
            raise ValueError("parent links do not reach a root: the table holds a cycle")
        step = spark.read.parquet(path)
        for _ in range(STEPS):
            step = _double(step)
        next_path = fresh_dir(spark, "levels")
        check = _write_round(step, next_path)
        remove_own_dir(spark, path)
        path = next_path
    if check["orphan"] is not None:
        o = check["orphan"]
        raise ValueError(f"tree {o['tree_id']}: node {o['node_id']} names a missing parent")
    levels = spark.read.schema(state.schema).parquet(path).select("tree_id", "node_id", (F.col("dist") + 1).alias("level"))
    return levels.join(base.drop("parent_id"), ["tree_id", "node_id"]).select("tree_id", "node_id", "level", "kind", "value")


def tree_metrics(levels: DataFrame) -> DataFrame:
    """Per tree: node count, depth, height, branch height, value total and leaf total.

    ``levels`` is the output of :func:`node_levels` (or any table with
    ``tree_id, level, kind, value``); one aggregation, combined map-side.
    """
    kind = F.col("kind")
    real = kind != "empty"
    depth = F.coalesce(F.max(F.when(real, F.col("level"))), F.lit(0)).cast("bigint")
    return levels.groupBy("tree_id").agg(
        F.count(F.when(real, F.lit(1))).alias("n_nodes"),
        depth.alias("depth"),
        F.greatest(depth - 1, F.lit(0)).alias("height"),
        F.coalesce(F.max(F.when(kind == "branch", F.col("level"))), F.lit(0)).cast("bigint").alias("branch_height"),
        F.coalesce(F.sum(F.when(kind.isin("branch", "leaf"), F.col("value"))), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(kind == "leaf", F.col("value"))), F.lit(0)).cast("bigint").alias("leaf_total"),
    )


def value_totals(nodes: DataFrame) -> DataFrame:
    """Per tree: ``total`` of branch and leaf values and ``leaf_total``; needs no levels."""
    kind = F.col("kind")
    return distinct_nodes(nodes).groupBy("tree_id").agg(
        F.coalesce(F.sum(F.when(kind.isin("branch", "leaf"), F.col("value"))), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(kind == "leaf", F.col("value"))), F.lit(0)).cast("bigint").alias("leaf_total"),
    )


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Nodes and value total of the subtree below and at each node: ``tree_id, node_id, n_nodes, total``.

    After i rounds a node holds the sums of all nodes less than 2**i links
    below it, and points 2**i links up. Each round adds every node's sums to
    the node it points at, combined before the shuffle, so a chain of
    thousands takes about a dozen rounds. Rows of kind ``empty`` are no nodes;
    a parent that does not exist counts as none. Raises if links run in a cycle.
    """
    spark = nodes.sparkSession
    real = distinct_nodes(nodes.filter("kind <> 'empty'").select("tree_id", "node_id", "parent_id", "value"))
    state = real.select(
        "tree_id", "node_id", F.col("parent_id").alias("jump"), F.lit(1).cast("bigint").alias("n_nodes"), F.coalesce("value", F.lit(0)).cast("bigint").alias("total")
    )
    schema, path, reach = state.schema, None, 1
    while True:
        obs = Observation("subtrees")
        next_path = fresh_dir(spark, "subtrees")
        state.observe(obs, F.count(F.lit(1)).alias("nodes"), F.count("jump").alias("moving")).write.parquet(next_path)
        if path:
            remove_own_dir(spark, path)
        path, state = next_path, spark.read.schema(schema).parquet(next_path)
        if not obs.get["moving"]:
            return state.drop("jump")
        if reach > 2 * obs.get["nodes"]:
            raise ValueError("parent links do not reach a root: the table holds a cycle")
        gains = state.filter("jump IS NOT NULL").groupBy("tree_id", F.col("jump").alias("node_id")).agg(F.sum("n_nodes").alias("more"), F.sum("total").alias("plus"))
        above = state.select("tree_id", F.col("node_id").alias("jump"), F.col("jump").alias("next"))
        state = state.join(gains, ["tree_id", "node_id"], "left").join(above, ["tree_id", "jump"], "left").select(
            "tree_id",
            "node_id",
            F.col("next").alias("jump"),
            (F.col("n_nodes") + F.coalesce("more", F.lit(0))).alias("n_nodes"),
            (F.col("total") + F.coalesce("plus", F.lit(0))).alias("total"),
        )
        reach *= 2
