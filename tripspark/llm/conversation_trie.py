"""Conversations as a prefix trie: which openings they share, and what sharing saves.

A node stands for a distinct sequence of first turns; the root, for none.  Its
members are the conversations that begin with it.  Packed as a trie, a training
set holds each shared opening once, and ``saved_tokens`` says how much text
that spares.

A turn's place and the hash of its prefix are running totals.  They are taken
within blocks of turns first and then carried from block to block, so one very
long conversation is spread over many tasks.  Totals over subtrees come from
``tree_totals``.

Defined results: turns go by ``turn``, null first, then by role and text; null
roles and texts are empty; rows without a conversation id are left out;
repeated rows are turns of their own; conversations without turns are members
of the root if ``conversations`` lists them; no rows give no nodes; other
columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.tables import written
from tripspark.llm.tree_totals import subtree_totals

#: Turns of one conversation that a task sorts at once.
BLOCK = 4096


def running(rows: DataFrame, key: str, block: Column, order: list[str], values: dict[str, str],
            total: Callable[[Column], Column], plus: Callable[[Column, Column], Column]) -> DataFrame:
    """``rows`` with running totals of columns over each ``key``'s rows: ``values`` maps new names to columns.
    ``block`` numbers runs of a key's rows in their order; ``plus`` adds what earlier blocks carry over, 0 for the first."""
    rows = rows.withColumn("_block", block)
    within = Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(key, "_block").agg(*[total(F.col(c)).alias(f"_{name}") for name, c in values.items()])
    carried = carried.select(key, "_block", *[total(F.col(f"_{name}")).over(before).alias(f"_{name}") for name in values])
    # Only conversations of several blocks carry anything over.
    joined = rows.join(carried.dropna(subset=[f"_{name}" for name in values]), [key, "_block"], "left")
    return joined.select(*rows.columns[:-1], *[
        plus(total(F.col(c)).over(within), F.coalesce(f"_{name}", F.lit(0))).alias(name) for name, c in values.items()])


def placed_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """``conv, place, role, text``: each turn's place in its conversation, from 1."""
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"), F.lit(1).alias("one"))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62)))
    return running(rows, "conv", block, ["turn", "role", "text"], {"place": "one"}, F.sum,
                   lambda a, b: a + b).select("conv", "place", "role", "text")


def _end_digests(batches):
    """From conversations sorted by node and id: per node, SHA-256 of the ids joined by commas."""
    node = digest = None
    for batch in batches:
        rows = [[], []]
        for new, conv in zip(batch.column("id").to_pylist(), batch.column("conv").to_pylist(), strict=True):
            if new != node:
                if digest:
                    rows[0].append(node)
                    rows[1].append(digest.hexdigest())
                node, digest = new, hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.string())], ["id", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], ["id", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per node: ``conv_id`` (its smallest member) and ``depth``, which name it together;
    ``parent_conv_id``; ``n_convs`` (members); ``n_children``; ``n_leaves`` (childless nodes in its subtree);
    ``saved_tokens`` (UTF-8 bytes that the subtree's shared turns would take again in the other members);
    ``ends_sha256`` (digest of the ids, in order, of the members that end here)."""
    placed = placed_turns(turns, conv_col, turn_col, role_col, text_col).select(
        "conv", "place", F.octet_length("text").alias("bytes"),
        *[F.xxhash64(F.lit(seed), "place", "role", "text").alias(f"own_{seed}") for seed in (1, 2)])
    # A prefix is the exclusive or of its turns' hashes, each taken with the turn's place.
    chained = running(placed, "conv", F.floor(F.col("place") / BLOCK), ["place"], {"h1": "own_1", "h2": "own_2"}, F.bit_xor,
                      lambda a, b: a.bitwiseXOR(b))
    ids = chained.select("conv").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select(conv_col).dropna()).distinct()
    zero = F.lit(0).cast("long")
    prefixes = written(chained.select(
        "conv", F.col("place").alias("depth"), "h1", "h2", F.col("h1").bitwiseXOR(F.col("own_1")).alias("p1"),
        F.col("h2").bitwiseXOR(F.col("own_2")).alias("p2"), F.col("bytes").cast("long").alias("bytes"))
        .union(ids.select("conv", *[zero] * 6)), "trie-prefixes")

    node = ["depth", "h1", "h2"]
    nodes = written(prefixes.groupBy(*node).agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
        F.first("bytes").alias("bytes")).withColumn("id", F.monotonically_increasing_id()), "trie-nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"),
                         F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(above, ["depth", "p1", "p2"], "left")
    kids = nodes.groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(kids, "id", "left").select(
        "id", "parent", *node, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), "trie-linked")

    last = prefixes.groupBy("conv").agg(F.max(F.struct(*node)).alias("last")).select("conv", "last.*")
    ends = (last.join(nodes.select("id", *node), node).select("id", "conv").repartition("id").sortWithinPartitions("id", "conv")
            .mapInArrow(_end_digests, "id long, ends_sha256 string"))
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    return (nodes.drop("n_leaves", "saved_tokens").join(totals, "id").join(ends, "id", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
