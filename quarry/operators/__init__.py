"""Distributed operators: DataFrame in, DataFrame out, composable with ``df.transform``.

``numbering`` (gap-free positions without single-task windows), ``frames``
(sliding sums), ``text``, ``ranking`` (top-k, global ranks, arg-max),
``aggregates``, ``ordering`` (sorts, shards, grouped lists), ``sampling``,
``combine`` (merge-sum, counter store), ``sketches`` (approximate counts and
quantiles), ``columns`` (scaling, map and array forms) and ``hierarchy``
(tree levels by pointer doubling).
"""
