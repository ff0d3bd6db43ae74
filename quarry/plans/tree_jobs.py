"""Forest jobs over ``tree_nodes``: node levels and per-tree depth, heights and sums.

Repeated node rows count once. Levels come from pointer doubling (see
:mod:`quarry.operators.hierarchy`); sums need no levels. Each ``*_SQL``
constant states the job's result in DuckDB SQL (a recursive walk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import hierarchy
from quarry.operators.hierarchy import node_levels, tree_metrics, value_totals
from quarry.sources import read_table

TREE_NODE_LEVELS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT tree_id, node_id, parent_id, kind, value FROM tree_nodes),
lv(tree_id, node_id, level) AS (
  SELECT tree_id, node_id, 1 FROM n WHERE parent_id IS NULL
  UNION ALL
  SELECT n.tree_id, n.node_id, lv.level + 1 FROM n JOIN lv ON n.tree_id = lv.tree_id AND n.parent_id = lv.node_id
)
SELECT lv.tree_id, lv.node_id, CAST(lv.level AS BIGINT) AS level, n.kind
FROM lv JOIN n USING (tree_id, node_id)
"""

TREE_SUMMARY_SQL = f"""
WITH n AS (SELECT DISTINCT tree_id, node_id, parent_id, kind, value FROM tree_nodes),
l AS ({TREE_NODE_LEVELS_SQL}),
d AS (
  SELECT tree_id, count(*) FILTER (WHERE kind <> 'empty') AS n_nodes,
         CAST(coalesce(max(level) FILTER (WHERE kind <> 'empty'), 0) AS BIGINT) AS depth,
         CAST(coalesce(max(level) FILTER (WHERE kind = 'branch'), 0) AS BIGINT) AS branch_height
  FROM l GROUP BY tree_id
),
s AS (
  SELECT tree_id, CAST(coalesce(sum(value) FILTER (WHERE kind IN ('branch', 'leaf')), 0) AS BIGINT) AS total,
         CAST(coalesce(sum(value) FILTER (WHERE kind = 'leaf'), 0) AS BIGINT) AS leaf_total
  FROM n GROUP BY tree_id
)
SELECT d.tree_id, n_nodes, depth, greatest(depth - 1, 0) AS height, branch_height, total, leaf_total
FROM d JOIN s USING (tree_id)
"""

SUBTREE_TOTALS_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT tree_id, node_id, parent_id, value FROM tree_nodes WHERE kind <> 'empty'),
up(tree_id, top, parent_id, value) AS (
  SELECT tree_id, node_id, parent_id, value FROM n
  UNION ALL
  SELECT n.tree_id, n.node_id, n.parent_id, up.value FROM up JOIN n ON n.tree_id = up.tree_id AND n.node_id = up.parent_id
)
SELECT tree_id, top AS node_id, count(*) AS n_nodes, CAST(coalesce(sum(value), 0) AS BIGINT) AS total
FROM up GROUP BY tree_id, top
"""

TREE_DEPTH_SQL = f"SELECT tree_id, depth FROM ({TREE_SUMMARY_SQL})"
TREE_HEIGHT_SQL = f"SELECT tree_id, height FROM ({TREE_SUMMARY_SQL})"
TREE_BRANCH_HEIGHT_SQL = f"SELECT tree_id, branch_height AS height FROM ({TREE_SUMMARY_SQL})"
TREE_SUM_SQL = f"SELECT tree_id, total FROM ({TREE_SUMMARY_SQL})"
TREE_LEAF_SUM_SQL = f"SELECT tree_id, leaf_total AS total FROM ({TREE_SUMMARY_SQL})"


def _nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tree_nodes")


def tree_node_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Level of every distinct node of every tree."""
    return node_levels(_nodes(spark, folder)).select("tree_id", "node_id", "level", "kind")


def tree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Node count, depth, height, branch height, value total and leaf total per tree."""
    return tree_metrics(node_levels(_nodes(spark, folder)))


def tree_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes on the longest root-to-node path of each tree."""
    return tree_summary(spark, folder).select("tree_id", "depth")


def tree_height(spark: SparkSession, folder: str) -> DataFrame:
    """Edges on the longest root-to-node path of each tree."""
    return tree_summary(spark, folder).select("tree_id", "height")


def tree_branch_height(spark: SparkSession, folder: str) -> DataFrame:
    """Most branch nodes on any root-to-node path of each tree."""
    return tree_summary(spark, folder).select("tree_id", "branch_height").withColumnRenamed("branch_height", "height")


def tree_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of branch and leaf values of each tree; needs no walk."""
    return value_totals(_nodes(spark, folder)).select("tree_id", "total")


def tree_leaf_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of leaf values of each tree; needs no walk."""
    return value_totals(_nodes(spark, folder)).select("tree_id", F.col("leaf_total").alias("total"))


def subtree_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Size and value total of the subtree of every node."""
    return hierarchy.subtree_totals(_nodes(spark, folder))
