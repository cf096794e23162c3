"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

Two documents link when their sets of five-word shingles share at least 3/4 of
their union.  The result is each document's connected component under these
links.  The join is exact; it goes from cheap tests to dear ones:

1. *Copies.*  Documents with equal shingle sets are one class, and only its
   smallest id goes on, so groups of copies cost nothing further.
2. *Cells.*  Linked documents share one of the first ``n - ceil(3n/4) + 1``
   shingles of any common order of all shingles.  The order puts shingles
   that many documents share last, so passages found everywhere bring nobody
   together.  A shingle's *centre* is the smallest document that has it among
   its first ones; every document joins its centres' cells, which then hold
   both ends of every link.
3. *Centre links.*  Each member is compared with its centre.  In a group of
   near copies this links nearly all, with one comparison each.
4. *Trees.*  Members not linked to their centre are searched for among all
   members of the cell.  Shingles are hashed into ``GROUPS`` groups; a
   document's counts per group are a point, and the sum of two points'
   coordinate minima bounds their overlap.  An R-tree over the points (here:
   the largest coordinates below each node) leaves out all pairs of nodes
   whose bound is too low.  Cells beyond ``BLOCK`` members are dealt to
   several tasks as pairs of blocks.
5. *Verification.*  Only members with such a pair have their shingle sets brought
   to the cell.  Pairs are tested until both ends are connected, so a cell of
   near copies gives fewer links than it has members, not one for every pair.

Defined results: null and empty texts, and those without words, have no
shingles and link with nothing; rows with one id have one result each, by the
sets of all of them; a null id links with nothing; other columns are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.arrays import binary_column, bytes_of, list_column, text_slices
from tripspark.llm.cells import blocks, by_ids, cells
from tripspark.llm.tables import written
from tripspark.llm.words import mix, shingle_sets
from tripspark.operators.components import connected_components

#: Coordinates of a document's point.
GROUPS = 256
#: A shingle is common from this number of documents on.
COMMON = 8
#: Size of the table of common shingles: 2**26 bits, 8 MB, however many there are.
COMMON_BITS = 26
#: Text bytes hashed at a time.
_SLICE = 1 << 20


def _sets(batches):
    for part in text_slices(batches, "text", _SLICE):
        yield part.column("id"), *shingle_sets(part.column("text"))


def _signatures(batches):
    """Id, number of shingles, and a 128-bit digest of the set."""
    for ids, hashes, offsets in _sets(batches):
        digest = []
        for salt in (1, 2):
            sums = np.zeros(len(hashes) + 1, np.uint64)
            np.cumsum(mix(hashes ^ np.uint64(salt)), out=sums[1:])
            digest.append(np.diff(sums[offsets]).view(np.int64))
        yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(offsets)), *map(pa.array, digest)],
                                         ["id", "n", "digest_a", "digest_b"])


def _first_shingles(common):
    """A task that lists each document's first shingles in the order
    (common, hash).  ``common``: a broadcast bit table, or None."""
    def run(batches):
        for ids, hashes, offsets in _sets(batches):
            sizes = np.diff(offsets)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            if common is not None:
                slot = hashes & np.uint64((1 << COMMON_BITS) - 1)
                often = common.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
                order = np.argsort(owner * 2 + often, kind="stable")  # hashes ascend within each document
                hashes = hashes[order]
            place = np.arange(len(hashes)) - offsets[owner]
            first = place < sizes[owner] - (3 * sizes[owner] + 3) // 4 + 1
            yield pa.RecordBatch.from_arrays([pa.array(hashes[first].view(np.int64)), ids.take(pa.array(owner[first]))],
                                             ["key", "id"])
    return run


def _common_table(spark: SparkSession, shingles: DataFrame):
    """A broadcast bit table in which the common shingles' places are set.
    Other shingles at the same places also count as common, which alters the
    order for all documents alike."""
    bits = (shingles.groupBy("key").count().where(F.col("count") >= COMMON)
            .select(F.col("key").bitwiseAND(F.lit((1 << COMMON_BITS) - 1)).alias("bit"))
            .groupBy(F.shiftright("bit", 15).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(32767))).alias("bits")))
    table = np.zeros(1 << COMMON_BITS - 3, np.uint8)
    for part, found in bits.collect():  # at most 2048 rows of 4 KB
        table[part * 4096:(part + 1) * 4096] = np.frombuffer(found, np.uint8)
    return spark.sparkContext.broadcast(table)


def _counts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For sets of shingles laid end to end, their counts per group."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    group = (hashes.view(np.uint64) >> np.uint64(64 - 8)).astype(np.int64)
    return np.bincount(owner * GROUPS + group, minlength=len(sizes) * GROUPS).astype(np.int32).reshape(-1, GROUPS)


def _points(batches):
    """Id, number of shingles, and their counts per group."""
    for ids, hashes, offsets in _sets(batches):
        sizes = np.diff(offsets)
        counts = _counts(hashes, sizes)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes), binary_column(counts.ravel().view(np.uint8), np.arange(len(sizes) + 1) * GROUPS * 4)],
            ["id", "n", "point"])


def _shingles(batches):
    """Id and shingle set."""
    for ids, hashes, offsets in _sets(batches):
        yield pa.RecordBatch.from_arrays([ids, list_column(hashes.view(np.int64), offsets)], ["id", "shingles"])


def _enough(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Shared shingles that make 100 * shared >= 75 * union."""
    return -(-3 * (n_a + n_b) // 7)


def tree_pairs(points_a: np.ndarray, n_a: np.ndarray, points_b: np.ndarray, n_b: np.ndarray,
               fanout: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Places (in a, in b) of all pairs whose summed coordinate minima reach
    what a link needs.  Both sides get an R-tree; pairs of nodes that pass go
    down to pairs of their children."""
    def tree(points, n):
        order = np.lexsort((points.argmax(axis=1), n))  # like sizes, then like shapes, lie together
        levels = [(points[order], n[order])]
        while len(levels[-1][1]) > fanout:
            high, low = levels[-1]
            cuts = np.arange(0, len(low), fanout)
            levels.append((np.maximum.reduceat(high, cuts), np.minimum.reduceat(low, cuts)))
        return order, levels

    (order_a, tree_a), (order_b, tree_b) = tree(points_a, n_a), tree(points_b, n_b)
    top = max(len(tree_a), len(tree_b)) - 1
    # The shallower tree waits at its top level until the other has come down to it.
    a, b = (x.ravel() for x in np.indices((len(tree_a[-1][1]), len(tree_b[-1][1]))))
    for level in range(top, -1, -1):
        (high_a, low_a), (high_b, low_b) = tree_a[min(level, len(tree_a) - 1)], tree_b[min(level, len(tree_b) - 1)]
        keep = []
        for i in range(0, len(a), 8192):
            x, y = a[i:i + 8192], b[i:i + 8192]
            bound = np.minimum(high_a[x], high_b[y]).sum(axis=1)
            keep.append(bound >= _enough(low_a[x], low_b[y]))
        keep = np.concatenate(keep) if keep else np.zeros(0, bool)
        a, b = a[keep], b[keep]
        if level:
            for tree_, side in ((tree_a, 0), (tree_b, 1)):
                if level < len(tree_):
                    x, other = (a, b) if side == 0 else (b, a)
                    child = (x[:, None] * fanout + np.arange(fanout)).ravel()
                    other = np.repeat(other, fanout)
                    real = child < len(tree_[level - 1][1])
                    child, other = child[real], other[real]
                    a, b = (child, other) if side == 0 else (other, child)
    return order_a[a], order_b[b]


def _places(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows to search for and those to search among lie in one pair of blocks: unlinked members of the
    first block, and the members of the second."""
    i, j = table.column("left")[0].as_py(), table.column("right")[0].as_py()
    block, linked = (table.column(c).to_numpy() for c in ("block", "linked"))
    return np.flatnonzero((block == i) & ~linked), np.flatnonzero(block == j)


def _cell_candidates(table: pa.Table) -> pa.Table:
    """The members of one pair of blocks whose points leave a link possible."""
    a, b = _places(table)
    n = table.column("n").to_numpy()
    points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.int32).reshape(-1, GROUPS)
    x, y = tree_pairs(points[a], n[a], points[b], n[b])
    other = a[x] != b[y]
    return table.drop_columns(["n", "point"]).take(pa.array(np.union1d(a[x][other], b[y][other])))


def _cell_links(table: pa.Table) -> pa.Table:
    """Links of one pair of blocks, on the members' shingle sets.  Members that are linked to the cell's centre
    are connected already."""
    a, b = _places(table)
    sets = table.column("shingles").combine_chunks()
    n = np.diff(sets.offsets.to_numpy())
    points = _counts(sets.flatten().to_numpy(), n)
    root = list(range(len(n)))
    for member in (centred := np.flatnonzero(table.column("linked").to_numpy()).tolist()):
        root[member] = centred[0]

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    x, y = tree_pairs(points[a], n[a], points[b], n[b])
    need, links = _enough(n[a[x]], n[b[y]]), []
    members = [s.values.to_numpy() for s in sets]
    for i, j, least in zip(a[x].tolist(), b[y].tolist(), need.tolist(), strict=True):
        if find(i) != find(j) and len(np.intersect1d(members[i], members[j], assume_unique=True)) >= least:
            root[find(i)] = find(j)
            links.append((i, j))
    ids = table.column("id").combine_chunks()
    return pa.table({c: ids.take(pa.array([link[k] for link in links], pa.int64())) for k, c in enumerate("ab")})


def _bounded(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sizes and points leave a link possible."""
    sizes = points.select("id", "n")
    near = (pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
            .where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)").select("a", "b"))
    near = by_ids(points.withColumnsRenamed({"id": "a", "n": "n_a", "point": "point_a"}), near, "inner", "a")
    both = near.join(points.withColumnsRenamed({"id": "b", "n": "n_b", "point": "point_b"}), "b")

    def possible(batches):
        for batch in batches:
            a, b = (bytes_of(batch.column(c))[0].view(np.int32).reshape(-1, GROUPS) for c in ("point_a", "point_b"))
            n_a, n_b = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
            passed = np.minimum(a, b).sum(axis=1) >= _enough(n_a, n_b)
            yield batch.select(["a", "b"]).filter(pa.array(passed))

    kind = points.schema["id"].dataType.simpleString()
    return both.select("a", "b", "n_a", "n_b", "point_a", "point_b").mapInArrow(possible, f"a {kind}, b {kind}")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` that link, by the shingle sets of their texts."""
    kind = texts.schema["id"].dataType.simpleString()
    pairs = written(pairs, "near-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = written(by_ids(texts, wanted, "left_semi").mapInArrow(_shingles, f"id {kind}, shingles array<long>"), "near-sets")
    both = (by_ids(sets.withColumnsRenamed({"id": "a", "shingles": "set_a"}), pairs, "inner", "a")
            .join(sets.withColumnsRenamed({"id": "b", "shingles": "set_b"}), "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= 75 * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the
    smallest id in its group of linked documents (its own where it has no link)."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    signed = written(texts.mapInArrow(_signatures, f"id {kind}, n long, digest_a long, digest_b long"), "near-signatures")
    same = ["n", "digest_a", "digest_b"]
    classes = signed.where("n > 0").groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("members"))
    member = written(signed.join(classes.where("members > 1"), same).where("id <> first")
                     .groupBy("id").agg(F.min("first").alias("first")), "near-copies")
    left_out = member.select("id").union(signed.where("n = 0 or id is null").select("id")).distinct()
    single = by_ids(texts.where("id is not null"), left_out, "left_anti")

    rows = f"key long, id {kind}"
    common = _common_table(spark, single.mapInArrow(_first_shingles(None), rows))
    near = written(cells(single.mapInArrow(_first_shingles(common), rows)), "near-cells")
    wanted = near.select("id").union(near.select("centre")).distinct()
    points = written(by_ids(single, wanted, "left_semi")
                     .mapInArrow(_points, f"id {kind}, n long, point binary"), "near-points")

    links = written(_verified(_bounded(near.toDF("a", "b"), points), single), "near-links")
    task = ["centre", "left", "right"]
    member_row = f"id {kind}, centre {kind}, linked boolean, block int, left int, right int"
    close = written(blocks(near, links).join(points, "id").groupBy(*task).applyInArrow(_cell_candidates, member_row), "near-close")
    sets = by_ids(single, close.select("id").distinct(), "left_semi").mapInArrow(_shingles, f"id {kind}, shingles array<long>")
    # Rows with one id count as one document here: any of its texts may link it.
    more = close.join(written(sets, "near-sets"), "id").groupBy(*task).applyInArrow(_cell_links, f"a {kind}, b {kind}")
    found = connected_components(spark, links.union(more).toDF("src", "dst"))

    node = F.coalesce("first", "id")
    return (signed.join(member, "id", "left").select("id", "n", node.alias("node")).join(found, "node", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "node").alias("component_id")))
