"""Joins within cells: finding linked items without comparing all with all.

Items (documents, lines) have keys such that linked items share at least one.
A key's *centre* is the smallest item that has it, and each item joins the
cells of its keys' centres, so a cell holds both ends of every link.  Members
are first compared with their centre.  Only those not linked to it are then
compared with the other members, in tasks that each hold two blocks of a cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a cell that one task compares with as many others.
BLOCK = 2048
#: Ids that a join may copy to every executor (8 MB); a larger side is shuffled.
SMALL = 1_000_000


def by_ids(rows: DataFrame, ids: DataFrame, how: str, on: str = "id") -> DataFrame:
    """``rows`` joined with the small rows ``ids`` on column ``on``, without
    moving ``rows`` where ``ids`` are few."""
    return rows.join(F.broadcast(ids) if ids.count() <= SMALL else ids, on, how)


def _first_of_key(batches):
    """From rows sorted by key and id: each item with the first one
    that has the same key, where that is another."""
    key = centre = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch.column("key").to_numpy(), batch.column("id")
        new = np.concatenate([[keys[0] != key], keys[1:] != keys[:-1]])
        start = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
        if centre is None:
            centre = ids.slice(0, 1)
        # Place 0 is the centre carried over from the batch before.
        centres = pa.concat_arrays([centre, ids]).take(pa.array(start + 1))
        key, centre = keys[-1], centres.slice(len(centres) - 1)
        pairs = pa.table({"id": ids, "centre": centres}).filter(pc.not_equal(ids, centres))
        yield from pairs.group_by(["id", "centre"]).aggregate([]).to_batches()


def cells(keys: DataFrame) -> DataFrame:
    """``id, centre`` for every item with a key that a smaller item has too.
    ``keys``: rows of ``key, id``.  A key's rows (two numbers each) are sorted
    on disk if need be and read in one pass, so its size takes no memory."""
    kind = keys.schema["id"].dataType.simpleString()
    return (keys.repartition("key").sortWithinPartitions("key", "id")
            .mapInArrow(_first_of_key, f"id {kind}, centre {kind}").distinct())


def blocks(cells: DataFrame, links: DataFrame) -> DataFrame:
    """The cells' members dealt to tasks ``centre, left, right``: in each, the
    members of block ``left`` that aren't ``linked`` to the centre are to be
    compared with the members of block ``right``.  ``links``: ``a, b``, an item
    and the centre that it links with."""
    linked = links.select(F.col("a").alias("id"), F.col("b").alias("centre"), F.lit(True).alias("linked"))
    members = cells.join(linked, ["id", "centre"], "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    open_cells = (members.groupBy("centre").agg(F.count("*").alias("members"), F.count_if(~F.col("linked")).alias("rest"))
                  .where("members > 1 and rest > 0")
                  .select("centre", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.col("block")
    meets = F.transform(every, lambda i: F.struct(i.alias("left"), block.alias("right")))
    sought = F.transform(every, lambda j: F.struct(block.alias("left"), j.alias("right")))
    return (members.join(open_cells, "centre")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
            .withColumn("task", F.explode(F.when(F.col("linked"), meets).otherwise(F.array_union(meets, sought))))
            .select("id", "centre", "linked", "block", "task.left", "task.right"))
