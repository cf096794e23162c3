"""Near-duplicate lines across documents.

Two lines are near duplicates when at most ``EDITS`` insertions, deletions or
replacements of a character turn one into the other.  A line cut into
``EDITS + 1`` segments then has a segment that the other line holds unchanged,
near the same place.  So each line is indexed by its segments (with its length
and the segment's number) and probes with those of its own substrings that
could be such a segment of a line of equal or slightly smaller length; the
possible starts are few.  Lines with a common segment share a cell, and pairs
within cells are verified by a banded bit-parallel edit distance.

Near-duplicate lines form classes (connected by such links).  Of each class
the first line stays, by document id and place.

Defined results: lines are compared without white space around them; lines
under ``SHORTEST`` characters are dropped only as exact repeats, since two
edits can turn one short line into an unrelated one; null and empty
texts have no lines to drop; rows with equal or null ids are read as one
document each, null ids last; other columns are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.arrays import list_column, offsets_of, text_slices
from tripspark.llm.cells import blocks, by_ids, cells
from tripspark.llm.tables import written
from tripspark.llm.words import mix, powers
from tripspark.operators.components import connected_components

EDITS, SHORTEST = 2, 30
_BASE = 0xD6E8FEB86659FD93
_SLICE = 1 << 20


def within(a: str, b: str, edits: int = EDITS) -> bool:
    """Whether at most ``edits`` edits turn ``a`` into ``b``.

    Bit d of ``reach[e]`` says that, with e edits, the first i characters of a
    match the first i + d - edits of b: a band of 2 * edits + 1 diagonals in
    one machine word, moved on by a character at a time."""
    if abs(len(a) - len(b)) > edits:
        return False
    if a == b:
        return True
    same = 0  # the common start needs no band
    while same < min(len(a), len(b)) and a[same] == b[same]:
        same += 1
    a, b = a[same:], b[same:]
    width = (1 << 2 * edits + 1) - 1
    places: dict[str, int] = {}
    for j, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << j
    reach = [((1 << e + 1) - 1) << edits & width for e in range(edits + 1)]
    for i, c in enumerate(a):
        found = places.get(c, 0)
        match = (found >> i - edits if i >= edits else found << edits - i) & width
        previous = reach
        reach = [previous[0] & match]
        for e in range(1, edits + 1):
            now = previous[e] & match | previous[e - 1] | previous[e - 1] >> 1  # match, replace, delete
            reach.append((now | reach[e - 1] << 1) & width)  # insert
        if not reach[-1]:
            return False
    return bool(reach[-1] >> len(b) - len(a) + edits & 1)


def _probes(edits: int) -> list[tuple[int, int, int]]:
    """``shorter, segment, shift``: a line may hold segment ``segment`` of a
    line that is ``shorter`` characters shorter, ``shift`` places further on.
    Shifts that would need more edits before or after the segment are left out."""
    out = []
    for shorter in range(edits + 1):
        for segment in range(edits + 1):
            low = max(-segment, shorter - (edits - segment))
            high = min(segment, shorter + edits - segment)
            out += [(shorter, segment, shift) for shift in range(low, high + 1)]
    return out


def segment_keys(lines: list[str], edits: int = EDITS) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lines' segments and probes, and the line of each."""
    sizes = np.array([len(x) for x in lines], np.int64)
    starts = offsets_of(sizes)[:-1]
    data = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    inverse = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    keys, owners = [], []
    own = [(0, segment, 0) for segment in range(edits + 1)]
    for shorter, segment, shift in dict.fromkeys(own + _probes(edits)):
        length = sizes - shorter  # of the line that has the segment
        begin, end = length * segment // (edits + 1), length * (segment + 1) // (edits + 1)
        fits = np.flatnonzero((begin + shift >= 0) & (end + shift <= sizes) & (length >= SHORTEST))
        a = (starts + begin + shift)[fits]
        text = (sums[(starts + end + shift)[fits]] - sums[a]) * inverse[a]
        keys.append(mix(text ^ mix((length[fits] * (edits + 1) + segment).astype(np.uint64))))
        owners.append(fits)
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def _lines(text: str) -> list[str]:
    return [line.strip() for line in text.split("\n")]


def _numbers(lines: list[str]) -> np.ndarray:
    """A 64-bit number for the content of each line; 0 for empty ones."""
    data, offsets = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32), offsets_of(
        np.array([len(x) for x in lines], np.int64))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(data.astype(np.uint64) + np.uint64(7)) * powers(_BASE, len(data)), out=sums[1:])
    content = mix((sums[offsets[1:]] - sums[offsets[:-1]]) * powers(pow(_BASE, -1, 1 << 64), len(data) + 1)[offsets[:-1]])
    content[np.diff(offsets) == 0] = 0
    return content.view(np.int64)


def _distinct_lines(part: pa.RecordBatch, seen: set[int]) -> tuple[list[str], list[int]]:
    """The long lines of a batch that aren't in ``seen``, and their numbers."""
    lines = [line for text in part.column("text").to_pylist() for line in _lines(text) if len(line) >= SHORTEST]
    new = {number: line for line, number in zip(lines, _numbers(lines).tolist(), strict=True)
           if number not in seen}
    return list(new.values()), list(new)


def _cell_links(table: pa.Table) -> pa.Table:
    """Verified links of one pair of blocks.  A line is tried against others
    until the two are connected: further links would join nothing new."""
    i, j = table.column("left")[0].as_py(), table.column("right")[0].as_py()
    block, linked = (table.column(c).to_numpy() for c in ("block", "linked"))
    ids, lines = table.column("id").to_numpy(), table.column("line").to_pylist()
    sizes = np.array([len(x) for x in lines])
    kinds = np.array([np.bincount([ord(c) & 15 for c in x], minlength=16) for x in lines])
    root = list(range(len(lines)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    right, out = np.flatnonzero(block == j), []
    for a in np.flatnonzero((block == i) & ~linked).tolist():
        close = (np.abs(sizes[right] - sizes[a]) <= EDITS) & (np.abs(kinds[right] - kinds[a]).sum(axis=1) <= 2 * EDITS)
        for b in right[close].tolist():
            if find(a) != find(b) and within(lines[a], lines[b]):
                root[find(a)] = find(b)
                out.append((ids[a], ids[b]))
    return pa.table({"a": pa.array([x for x, _ in out], pa.int64()), "b": pa.array([y for _, y in out], pa.int64())})


def duplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_lines``, ``dropped`` (numbers, from 0,
    of the lines that nearly repeat an earlier one) and ``classes`` (the class
    of each dropped line)."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def number(batches):
        for part in text_slices(batches, "text", _SLICE):
            found = [_lines(text) for text in part.column("text").to_pylist()]
            flat = _numbers([line for lines in found for line in lines])
            yield pa.RecordBatch.from_arrays([part.column("id"), list_column(flat, offsets_of(
                np.array([len(lines) for lines in found])))], ["id", "lines"])

    def keys(batches):
        seen: set[int] = set()
        for part in text_slices(batches, "text", _SLICE):
            lines, numbers = _distinct_lines(part, seen)
            seen = seen | set(numbers) if len(seen) < 200_000 else set(numbers)
            if lines:
                found, owner = segment_keys(lines)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.array(numbers)[owner])], ["key", "id"])

    def content(batches):
        for part in text_slices(batches, "text", _SLICE):
            lines, numbers = _distinct_lines(part, set())
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(lines, pa.string())], ["id", "line"])

    numbered = written(texts.mapInArrow(number, f"id {kind}, lines array<long>")
                       .withColumn("row", F.monotonically_increasing_id()), "line-numbers")
    near = written(cells(texts.select("text").mapInArrow(keys, "key long, id long")), "line-cells")
    wanted = near.select("id").union(near.select("centre")).distinct()
    lines = written(by_ids(texts.select("text").mapInArrow(content, "id long, line string"), wanted, "left_semi")
                    .dropDuplicates(["id"]), "line-texts")

    @F.pandas_udf("boolean")
    def near_equal(a, b):
        return a.combine(b, within)

    pairs = (near.join(lines, "id").withColumnRenamed("line", "a_line")
             .join(lines.select(F.col("id").alias("centre"), F.col("line").alias("b_line")), "centre"))
    links = written(pairs.where(near_equal("a_line", "b_line")).select(F.col("id").alias("a"), F.col("centre").alias("b")),
                    "line-links")
    more = (blocks(near, links).join(lines, "id").groupBy("centre", "left", "right")
            .applyInArrow(_cell_links, "a long, b long"))
    classes = connected_components(spark, links.union(more).toDF("src", "dst"))

    placed = (numbered.select("row", "id", F.posexplode("lines").alias("place", "node")).where("node <> 0")
              .join(classes, "node", "left").select("row", "id", "place", F.coalesce("component", "node").alias("class")))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "row", "place")
    firsts = placed.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    dropped = (placed.join(firsts, "class").where((F.col("row") != F.col("first.row")) | (F.col("place") != F.col("first.place")))
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "class"))).alias("dropped")))
    return (numbered.join(dropped, "row", "left")
            .select(F.col("id").alias(id_col), F.size("lines").alias("n_lines"),
                    F.coalesce("dropped.place", F.expr("array()").cast("array<int>")).alias("dropped"),
                    F.coalesce("dropped.class", F.expr("array()").cast("array<bigint>")).alias("classes")))
