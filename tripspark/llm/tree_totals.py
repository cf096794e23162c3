"""Subtree totals of a forest, however deep or wide, by parallel tree contraction.

A node's total is the sum of a value over itself and everything below it.
Summing level by level takes a join per level.  Here the tree shrinks from
both ends instead, in rounds of joins:

- *Rake.*  Leaves leave the tree.  Their totals are known, and their parents
  take them up.
- *Compress.*  Of each chain of nodes with one child, some leave from the
  middle.  Each notes its child and by how much its own total exceeds the
  child's; the child moves up to the next node and carries that value along.

Which nodes of a chain leave is settled by one binary digit of their depths,
another one in each round: those with a 1 whose parent has a 0.  No two of
them are neighbours, so none waits for another.  On an untouched chain that is
every second node, and since a node's depth exceeds its parent's, each pair
differs that way in some digit: once through the digits, no chain is left.

At the end the nodes that left chains are expanded again: each follows the
notes down to a raked leaf, in steps that double.

Every round is written to shared storage.  Children are summed before they are
shuffled, so a node with very many takes no single task's time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.tables import written


def _contract(tree: DataFrame, values: list[str], digit: int) -> DataFrame:
    """One round.  ``tree`` has ``id, depth, parent, parent_depth, leaf``, the sums ``<value>`` so far and
    ``up_<value>``, what was cut out between the node and its parent.  Afterwards ``state`` is *raked* (the sums
    are totals), *cut* (the sums are what the total exceeds that of ``child`` by) or *live*."""
    plus = lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    below = tree.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count_if(~F.col("leaf")).alias("rest"), F.min(F.when(~F.col("leaf"), F.col("id"))).alias("child"),
        *[F.sum(F.when(F.col("leaf"), F.col(v) + F.col(f"up_{v}"))).alias(f"got_{v}") for v in values],
        *[F.sum(F.when(~F.col("leaf"), F.col(f"up_{v}"))).alias(f"under_{v}") for v in values])
    # Leaves have no children, so the join leaves them as they are: raked.
    raked = tree.join(below, "id", "left").select(
        "id", "depth", "parent", "parent_depth", "leaf", "child", F.coalesce("rest", F.lit(0)).alias("rest"),
        *[plus(F.col(v), F.col(f"got_{v}")).alias(v) for v in values], *[f"up_{v}" for v in values],
        *[f"under_{v}" for v in values])
    bit = lambda c: F.shiftright(c, digit).bitwiseAND(F.lit(1))
    cut = ~F.col("leaf") & (F.col("rest") == 1) & F.col("parent").isNotNull() & (bit("depth") == 1) & (bit("parent_depth") == 0)
    raked = raked.withColumn("cut", F.coalesce(cut, F.lit(False)))
    moves = raked.where("cut").select(F.col("child").alias("id"), F.col("parent").alias("to"), F.col("parent_depth").alias("to_depth"),
                                      *[(F.col(v) + F.col(f"up_{v}")).alias(f"more_{v}") for v in values])
    return raked.join(moves, "id", "left").select(
        "id", "depth", F.coalesce("to", "parent").alias("parent"), F.coalesce("to_depth", "parent_depth").alias("parent_depth"),
        (F.col("rest") == 0).alias("leaf"), F.when(F.col("leaf"), "raked").when(F.col("cut"), "cut").otherwise("live").alias("state"),
        F.when(F.col("cut"), F.col("child")).alias("child"),
        *[F.when(F.col("cut"), F.col(v) + F.col(f"under_{v}")).otherwise(F.col(v)).alias(v) for v in values], *[plus(F.col(f"up_{v}"), F.col(f"more_{v}")).alias(f"up_{v}") for v in values])


def _expand(removed: DataFrame, values: list[str]) -> DataFrame:
    """Totals of all nodes from rows ``id, child, <values>``: where there is a child, its total is to be added."""
    while not removed.where("child is not null").isEmpty():
        below = removed.select(F.col("id").alias("child"), F.col("child").alias("next"), *[F.col(v).alias(f"more_{v}") for v in values])
        moved = removed.where("child is not null").join(below, "child").select(
            "id", F.col("next").alias("child"), *[(F.col(v) + F.col(f"more_{v}")).alias(v) for v in values])
        removed = written(removed.where("child is null").unionByName(moved), "tree-totals")
    return removed.drop("child")


def subtree_totals(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``id`` and, for each of the ``values`` columns (whole numbers, not null), its sum over the node's subtree.

    ``nodes``: unique ``id``, ``parent`` (null for roots), ``depth`` (that of the parent plus 1) and the values.
    No nodes give no rows."""
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    live = nodes.select("id", "depth", "parent", (F.col("depth") - 1).alias("parent_depth"), F.lit(False).alias("leaf"),
                        *[F.col(v).cast("long").alias(v) for v in values], *[F.lit(0).cast("long").alias(f"up_{v}") for v in values])
    rounds = []
    while not live.isEmpty():
        step = written(_contract(live, values, len(rounds) % max(1, int(deepest).bit_length())), "tree-rounds")
        rounds.append(step.where("state <> 'live'").select("id", "child", *values))
        live = step.where("state = 'live'").drop("state", "child")
    return _expand(reduce(DataFrame.unionByName, rounds), values) if rounds else live.select("id", *values)
