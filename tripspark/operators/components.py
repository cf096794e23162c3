"""Connected components of an undirected graph held as an edge DataFrame.

Two star operations alternate until the edges stop changing.  *Large star*:
every node passes its smallest neighbour (itself included) on to its larger
neighbours.  *Small star*: every node points its smaller neighbours, and
itself, at the smallest of them.  Both keep components connected, and every
label moves along with the nodes that already carry it, so distances to a
component's smallest node shrink geometrically: the number of rounds grows
with the logarithm of the longest chain, not with its length.  Each round's
edges are checkpointed to the shared checkpoint folder, cutting the lineage
and surviving lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Edges ``src > dst`` after a large star."""
    both = edges.union(edges.select("dst", "src"))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (both.join(lowest, "src").where("dst > src")
            .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges ``src > dst`` after a small star."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(lowest).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Count and hash sum of the edges: equal for equal edge sets."""
    hashes = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashes)).first())


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``src, dst``);
    ``component`` is the smallest node id in its connected component.  Edges
    may repeat, run either way or join a node to itself."""
    ensure_checkpoint_dir(spark)
    edges = edges.select("src", "dst").checkpoint()
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    stars = (edges.where("src <> dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    before = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = _digest(stars)
        if now == before:
            break
        before = now
    return (nodes.join(stars.withColumnRenamed("src", "node"), "node", "left")
            .select("node", F.coalesce("dst", "node").alias("component")))
