"""Exact duplicates: an extendible-hash index of text contents.

Texts count as equal when they are the same after lower-casing A-Z.  Equal
texts, compared byte by byte, become one entry in each task before they move,
so a text copied millions of times is one entry: a 64-bit key, the text's
SHA-256 digest, the row that stays and the number of copies.

The entries lie in shared files by bucket.  The directory is the leading bits
of the key; a bucket of more than ``CAPACITY`` entries splits at the next bit,
doubling the directory, until each fits.  A bucket is a range of keys that one
task owns and writes in key order, so different texts that share a key are
chained side by side.  Every document then looks itself up: the directory
names its bucket, the key finds the chain, and the digest the entry in it.

Everything runs in DataFrame functions.

Defined results: a null text equals an empty one; of equal texts the row with
the largest id stays (rows that repeat that id with it); null ids stay only
where all ids of the group are null; other columns are left out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripspark.llm.tables import written

#: Index entries in a bucket before it splits.
CAPACITY = 10_000
#: Most leading key bits in the directory: 65,536 slots, under 1 MB.
DIRECTORY_BITS = 16
#: An entry that holds more than this part of all rows is copied to every
#: task that looks it up.  There are fewer than 10,000 such entries.
CROWDED = 1e-4


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and nothing else changed."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _slot(key: Column, bits: int = DIRECTORY_BITS) -> Column:
    return F.shiftrightunsigned(key, 64 - bits)


def directory(index: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``slot, depth, bucket`` for the leading key bits in use: the fewest bits
    (``depth``) with which a slot's bucket holds at most ``capacity`` entries."""
    slots = index.groupBy(_slot("key").alias("slot")).agg(F.count("*").alias("entries"))
    levels = (slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS))))
              .withColumn("bucket", F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)")))
    fits = (levels.groupBy("depth", "bucket").agg(F.sum("entries").alias("entries"))
            .where((F.col("entries") <= capacity) | (F.col("depth") == DIRECTORY_BITS)))
    return (levels.select("slot", "depth", "bucket").join(fits.select("depth", "bucket"), ["depth", "bucket"])
            .groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("b"))
            .select("slot", "b.depth", "b.bucket"))


def placed(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """``rows`` with the ``depth`` and ``bucket`` that the directory gives their ``key``."""
    return rows.withColumn("slot", _slot("key")).join(F.broadcast(slots), "slot").drop("slot")


def build_index(texts: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, DataFrame]:
    """The directory and the stored index of ``texts`` (``id, text``): per
    distinct text its ``depth, bucket, key, sha, keep_id, group_size``."""
    contents = texts.groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    contents = written(contents.select(*_address(), "keep_id", "group_size"), "dedup-contents")
    slots = written(directory(contents, capacity), "dedup-directory")
    owned = placed(contents, slots).repartition("depth", "bucket").sortWithinPartitions("depth", "bucket", "key")
    return slots, written(owned, "dedup-index")


def _address() -> list[Column]:
    return [F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("sha")]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id`` (the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the lower-cased text)."""
    texts = docs.select(F.col(id_col).alias("id"), lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    slots, index = build_index(texts)

    sought = written(placed(texts.select("id", *_address()), slots), "dedup-sought")
    place = ["depth", "bucket", "key", "sha"]
    crowded = F.col("group_size") > CROWDED * sought.count()
    many = F.broadcast(index.where(crowded & (F.col("group_size") > 1)))
    found = (sought.join(many, place)
             .union(sought.join(many, place, "left_anti").join(index, place)))
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))
