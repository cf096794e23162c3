"""Mixing document sources to target weights.

Sources in code-point order (null last) weigh 3, 1, 2, repeating, and share a
budget of words by weight; no source gives more than twice its size, and what
it can't give goes to the others by weight.

A source's documents are dealt into blocks by a hash.  Whole copies come
first; the rest of a target is drawn as blocks in a random but repeatable
order, the last block by documents: those that fit, then those that fit into
what they leave, and at last the one nearest in size to the rest.  The drawn blocks then go to output shards by a splitting
tree: each node halves its block quotas by a multivariate hypergeometric draw,
as an even shuffle of all blocks would, until every shard has exact quotas.
Each shard takes its own run of every source's permuted blocks and shuffles
its documents locally.

Everything runs in DataFrame functions, and equal input gives equal output.

Defined results: a null or empty text has size 0 and is taken 0 words (once,
where its source gives whole copies); rows with equal or null ids are drawn
one by one; an empty table gives an empty mix; other columns are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.probability import hypergeometric
from tripspark.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
#: Words of a block on average, and of an output shard at most.
BLOCK_WORDS, SHARD_WORDS = 100_000, 4_000_000
#: Times that a block drawn in part is gone through for documents that still fit.
PASSES = 4


def _random(*parts) -> Column:
    return F.xxhash64(F.lit("mix"), *parts)


def source_targets(sizes: DataFrame, budget: float = 1.5, most: float = 2.0, weights=WEIGHTS) -> DataFrame:
    """``source, source_size, place, target`` per source.  ``sizes``: rows of
    ``source, size``.  ``budget``: words to give, as a share of all there are;
    ``most``: a target's limit, as a share of its source's size."""
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = per_source.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1)
    limit = most * F.col("source_size")
    # Sources fill up in the order of limit / weight.  The level is what a unit of weight
    # gives once those before have reached their limits; from the first it doesn't fill, it stays.
    filling = Window.orderBy(limit / weight, "place")
    everything = Window.partitionBy()
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = budget * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (ranked.withColumn("level", left / F.sum(weight).over(after))
            .withColumn("level", F.max(F.when(F.col("level") * weight < limit, F.col("level"))).over(everything))
            .select("source", "source_size", "place",
                    F.least(limit, F.coalesce(F.col("level") * weight, limit)).alias("target")))


def shard_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """``shard, place, first, quota``: the blocks that each of ``2**levels``
    shards gets of each source, and the number of that source's blocks in the
    shards before.  ``quotas``: rows of ``place, blocks``."""
    tree = quotas.groupBy().agg(F.array_sort(F.collect_list(F.struct("place", "blocks"))).alias("held"))
    tree = tree.select(F.lit(0).cast("long").alias("node"), "held")
    total = lambda held: F.aggregate(held, F.lit(0).cast("long"), lambda a, x: a + x["blocks"])
    for level in range(levels):
        if level % 8 == 7:  # many nodes by now, all in one task
            tree = tree.repartition("node")
        uniform = lambda x: (F.pmod(_random("node", x["place"], F.lit("split")), F.lit(1 << 52)) + 0.5) / (1 << 52)

        def draw(state, x):
            taken = hypergeometric(state["draws"], x["blocks"], state["rest"], uniform(x))
            return F.transform(F.array(taken), lambda n: F.struct(
                (state["draws"] - n).alias("draws"), (state["rest"] - x["blocks"]).alias("rest"),
                F.concat(state["left"], F.array(F.struct(x["place"].alias("place"), n.alias("blocks")))).alias("left")))[0]

        start = F.struct(F.floor(F.col("n") / 2).alias("draws"), F.col("n").alias("rest"),
                         F.slice("held", 1, 0).alias("left"))
        left = F.aggregate("held", start, draw, lambda state: state["left"])
        halves = tree.withColumn("n", total(F.col("held"))).withColumn("left", left)
        right = F.zip_with("held", "left", lambda a, b: F.struct(a["place"].alias("place"),
                                                                 (a["blocks"] - b["blocks"]).alias("blocks")))
        tree = (halves.select("node", F.posexplode(F.array(F.col("left"), right)).alias("side", "held"))
                .select((F.col("node") * 2 + F.col("side")).alias("node"), "held"))
        # Each level is a job of its own, so that plans don't grow with the number of levels.
        tree = written(tree, "mix-quotas")
    before = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return (tree.select(F.col("node").alias("shard"), F.inline("held"))
            .select("shard", "place", F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("first"),
                    F.col("blocks").alias("quota")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        budget: float = 1.5) -> DataFrame:
    """One row per document: its id, ``size`` in words, ``source_size``,
    ``target`` (its source's), ``taken`` (words the mix takes, repeats counted)
    and ``shards`` (one entry per time that it is taken)."""
    sizes = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                                F.xxhash64(F.lit("mix"), id_col, text_col).alias("order")), "mix-sizes")
    targets = written(source_targets(sizes, budget).withColumn("blocks", F.greatest(
        F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS))), "mix-targets")
    small = F.broadcast(targets) if targets.count() <= 100_000 else targets
    named = (sizes.join(small, sizes.source.eqNullSafe(targets.source))
             .select("id", "size", "order", "place", "source_size", "target", F.pmod("order", "blocks").alias("block"),
                     F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).alias("copies")))

    # Blocks in random order: those within the rest of the target are drawn, the last one in part.
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    order = Window.partitionBy("place").orderBy(_random("place", "block"), "block")
    blocks = (named.groupBy("place", "block").agg(F.sum("size").alias("words"), F.first("copies").alias("copies"),
                                                  F.first(rest).alias("rest"))
              .withColumn("room", F.col("rest") - F.sum("words").over(order) + F.col("words"))
              .withColumn("drawn", F.col("copies") + (F.col("room") > 0).cast("int"))
              .withColumn("first", F.sum("drawn").over(order) - F.col("drawn")))
    blocks = written(blocks.select("place", "block", "words", "room", "drawn", "first"), "mix-blocks")

    words = blocks.agg(F.sum(F.col("words") * F.col("drawn"))).first()[0] or 0
    levels = max(0, int(words // SHARD_WORDS)).bit_length()
    quotas = shard_quotas(blocks.groupBy("place").agg(F.sum("drawn").alias("blocks")), levels)
    draws = blocks.select("place", "block", F.explode(F.expr("sequence(first, first + drawn)")).alias("draw"), "first", "drawn")
    draws = draws.where("draw < first + drawn")
    runs = quotas.where("quota > 0").select("shard", "place", F.explode(F.expr("sequence(first, first + quota - 1)")).alias("draw"))
    dealt = (draws.join(runs, ["place", "draw"])
             .groupBy("place", "block").agg(F.sort_array(F.collect_list(F.struct("draw", "shard"))).alias("dealt")))
    blocks = blocks.join(dealt, ["place", "block"], "left")

    # In a block drawn in part, each pass takes documents in random order while they fit; a long
    # one that doesn't is left out of the next. The nearest in size to what is left closes the gap.
    partly = F.col("room").between(1e-9, F.col("words") - 1e-9)
    placed = named.join(blocks.select("place", "block", "room", "words", "drawn", "dealt"), ["place", "block"])
    block = Window.partitionBy("place", "block")
    cut = placed.where(partly).withColumn("gap", F.col("room")).withColumn("got", F.lit(False))
    for _ in range(PASSES):
        open_ = ~F.col("got") & (F.col("size") <= F.col("gap"))
        cut = (cut.withColumn("upto", F.sum(F.when(open_, F.col("size"))).over(block.orderBy("order", "id")))
               .withColumn("fits", open_ & (F.col("upto") <= F.col("gap")))
               .withColumn("got", F.col("got") | F.col("fits"))
               .withColumn("gap", F.col("gap") - F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))).over(block), F.lit(0))))
    nearest = block.orderBy(F.when(~F.col("got"), F.abs(F.col("size") - F.col("gap"))).asc_nulls_last(), "order", "id")
    cut = (cut.withColumn("closes", ~F.col("got") & (F.row_number().over(nearest) == 1) & (F.col("size") < 2 * F.col("gap")))
           .withColumn("times", F.col("copies") + (F.col("got") | F.col("closes")).cast("int"))
           .drop("upto", "fits", "gap", "got", "closes"))
    whole = placed.where(~partly).withColumn("times", F.col("drawn"))
    return cut.unionByName(whole).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.col("times")).cast("long").alias("taken"),
        F.coalesce(F.slice(F.col("dealt.shard"), 1, F.col("times").cast("int")), F.expr("array()").cast("array<bigint>")).alias("shards"))
