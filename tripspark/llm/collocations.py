"""Phrases that occur far more often than their parts would let expect.

Per language, phrases of 2 to ``LONGEST`` words are counted exactly if they
occur at least ``LEAST`` times, length by length:

1. Words are counted by grouping.
2. Candidates of one length become double-array tries of at most ``SHARD``
   phrases, each of which is broadcast in turn.  All positions of a text move
   through a trie together, and the final states are counted per task, then
   summed.
3. The same pass gathers the candidates that are a word longer: what follows a
   frequent phrase so that its last words are frequent too.  A task counts them
   within long stretches of text before it passes them on, and those that are
   rare in sum never get into a trie.

A phrase's score compares its count with that expected of its parts, for the
cut into two parts that explains it best.

Words are told apart by 64-bit codes of their bytes and language.  Different
words share one about once in 10**19 pairs.

Defined results: a null text is empty, a null language is ``und``; repeated
rows count again; no frequent phrase gives no rows; other columns are left out.
"""

from __future__ import annotations

from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.arrays import binary_column, bytes_of, gather_runs, offsets_of, text_slices
from tripspark.llm.phrase_tries import PhraseTrie
from tripspark.llm.tables import written
from tripspark.llm.words import mix, powers

LONGEST = 5
LEAST = 100
#: Phrases of one broadcast trie; it takes up to about 100 MB.
SHARD = 1 << 20
#: Words of a stretch of text, which a task holds at once.
STRETCH = 1 << 22
#: Phrases reported per language.
TOP = 2000

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes that end a word, and those of them that also end a piece of text.
_ENDS_PIECE = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_ENDS_WORD = _ENDS_PIECE | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


def _words(batch: pa.RecordBatch):
    """The batch's lower-cased bytes, and of each word: where it starts, its length, its row, its code, and
    whether it starts a piece."""
    data, offsets = bytes_of(batch.column("text"))
    data = _LOWER[data]
    inside = ~_ENDS_WORD[data]
    edge = np.zeros(len(data) + 1, bool)  # a word also ends with its text
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    codes = (sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64), len(data))[starts]
    row = np.searchsorted(offsets, starts, side="right") - 1
    langs = pc.dictionary_encode(batch.column("lang"))
    salt = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")
                     for lang in langs.dictionary.to_pylist()], np.uint64)
    codes = mix(codes ^ salt[langs.indices.to_numpy()][row]) | np.uint64(1)  # 0 is left for the gaps between pieces
    pieces = np.cumsum(_ENDS_PIECE[data])
    piece = pieces[starts] if len(starts) else pieces[:0]
    new = np.ones(len(starts), bool)
    new[1:] = (piece[1:] != piece[:-1]) | (row[1:] != row[:-1])
    return data, starts, ends - starts, row, codes, new


def _word_counts(batches):
    """``lang, code, word, count`` of each slice's words, and each language's number of words with null ``code``."""
    for batch in text_slices(batches, "text"):
        data, starts, lengths, row, codes, _ = _words(batch)
        found, first, counts = np.unique(codes, return_index=True, return_counts=True)
        lang = batch.column("lang")
        spelled = binary_column(gather_runs(data, starts[first], lengths[first]), offsets_of(lengths[first])).cast(pa.string())
        yield pa.RecordBatch.from_arrays([lang.take(pa.array(row[first])), pa.array(found.view(np.int64)), spelled, pa.array(counts)],
                                         ["lang", "code", "word", "count"])
        nothing = pa.nulls(len(lang))
        yield pa.RecordBatch.from_arrays([lang, nothing.cast(pa.int64()), nothing.cast(pa.string()),
                                          pa.array(np.bincount(row, minlength=len(lang)))], ["lang", "code", "word", "count"])


def _stretches(batches):
    """Word codes of many texts, with a 0 before each piece and at the end."""
    held, size = [np.zeros(0, np.uint64)], 0
    for batch in text_slices(batches, "text"):
        *_, codes, new = _words(batch)
        line = np.zeros(len(codes) + int(new.sum()), np.uint64)
        line[np.arange(len(codes)) + np.cumsum(new)] = codes
        held.append(line)
        size += len(codes)
        if size >= STRETCH:
            yield np.append(np.concatenate(held), np.uint64(0))
            held, size = held[:1], 0
    if size:
        yield np.append(np.concatenate(held), np.uint64(0))


def _through(shared, extend: bool, whole: bool):
    """A task that counts the phrases of a broadcast trie (``key, null, count``) and what follows them in the text
    (``key, next, count``).  ``whole``: the trie has all candidates of its length, so that phrases without a frequent
    end can be left out."""
    def run(batches):
        trie, keys = shared.value
        counts = np.zeros(trie.size, np.int64)
        for line in _stretches(batches):
            at, number = trie.find(line)
            counts += np.bincount(number, minlength=trie.size)
            if not extend:
                continue
            after = line[at + trie.length]
            going = after != 0
            if whole:
                starts = np.zeros(len(line) + 1, bool)
                starts[at] = True
                going &= starts[at + 1]
            key, after = keys[number[going]], after[going]
            _, first, many = np.unique(mix(after ^ mix(key.view(np.uint64))), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key[first]), pa.array(after[first].view(np.int64)), pa.array(many)],
                                             ["key", "next", "count"])
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(keys[seen]), pa.nulls(len(seen), pa.int64()), pa.array(counts[seen])],
                                         ["key", "next", "count"])
    return run


def _counted(texts: DataFrame, candidates: DataFrame, length: int, least: int, extend: bool, shard: int) -> DataFrame:
    """``key, next, count`` of all that occurs ``least`` times, from one pass over the texts for each trie that the
    candidates fill; see ``_through``."""
    context = texts.sparkSession.sparkContext
    tries, parts = -(-candidates.count() // shard), []
    for i in range(tries):
        rows = candidates.where(F.pmod("key", F.lit(tries)) == i).select("key", "words").toArrow().combine_chunks()
        if not rows.num_rows:
            continue
        phrases = rows.column("words").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, length)
        shared = context.broadcast((PhraseTrie(phrases), rows.column("key").to_numpy()))
        seen = texts.mapInArrow(_through(shared, extend, tries == 1), "key long, next long, count long")
        parts.append(written(seen.groupBy("key", "next").agg(F.sum("count").alias("count")).where(F.col("count") >= least),
                             "phrase-counts"))
        shared.unpersist()
    return reduce(DataFrame.unionByName, parts)


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST,
                     longest: int = LONGEST, shard: int = SHARD) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``longest`` words that occur ``least`` times: ``key, lang, words`` (codes), ``phrase, f``;
    and each language's number of words: ``lang, n``."""
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = written(texts.mapInArrow(_word_counts, "lang string, code long, word string, count long")
                    .groupBy("lang", "code", "word").agg(F.sum("count").alias("f"))
                    .where((F.col("f") >= least) | F.col("code").isNull()), "phrase-words")
    sizes = words.where("code is null").select("lang", F.col("f").alias("n"))
    words = words.where("code is not null")
    key = F.xxhash64("words").alias("key")
    candidates = words.select("lang", F.array("code").alias("words"), F.col("word").alias("phrase")).select(key, "*")
    last = words.select(F.col("code").alias("next"), "word")
    found = [candidates.withColumn("f", F.lit(0).cast("long")).limit(0)]
    for length in range(1, longest + 1):
        if candidates.isEmpty():
            break
        passed = _counted(texts, candidates, length, least, length < longest, shard)
        counts = passed.where("next is null").select("key", F.col("count").alias("f"))
        found.append(written(candidates.join(counts, "key"), "phrase-frequent"))
        longer = (passed.where("next is not null").select("key", "next").join(found[-1].drop("f"), "key").join(last, "next")
                  .select("lang", F.concat("words", F.array("next")).alias("words"), F.concat_ws(" ", "phrase", "word").alias("phrase")))
        if length > 1:
            ends = found[-1].select(F.col("key").alias("end"))
            longer = longer.join(ends, F.xxhash64(F.slice("words", 2, length)) == F.col("end"), "left_semi")
        candidates = written(longer.select(key, "*"), "phrase-candidates")
    return reduce(DataFrame.unionByName, found), sizes


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, top: int = TOP,
                 longest: int = LONGEST, shard: int = SHARD) -> DataFrame:
    """Each language's ``top`` phrases of at least two words: ``lang, rank, phrase``; ``a``, the phrase's count;
    ``l`` and ``r``, those of its parts; ``n``, the language's number of words; and ``score``, 1000 * a * n / (l * r)
    rounded down, at the cut where it is lowest (of equal ones, the first).  Phrases that never occur outside one
    longer frequent phrase are left out."""
    frequent, sizes = frequent_phrases(docs, text_col, lang_col, least, longest, shard)
    length = F.size("words")
    phrases = frequent.where(length > 1)
    # A phrase that a longer one always surrounds is also always part of one just a word longer.
    shorter = F.array(F.xxhash64(F.slice("words", F.lit(1), length - 1)), F.xxhash64(F.slice("words", F.lit(2), length - 1)))
    around = phrases.select(F.explode(shorter).alias("key"), "f").groupBy("key").agg(F.max("f").alias("around"))
    free = phrases.join(around, "key", "left").where("around is null or around < f").drop("around")

    cuts = free.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.select("key", "lang", "phrase", F.col("f").alias("a"), "k", F.xxhash64(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
                       F.xxhash64(F.slice("words", F.col("k") + 1, length - F.col("k"))).alias("right"))
    sides = [frequent.select(F.col("key").alias(side), F.col("f").alias(side[0])) for side in ("left", "right")]
    exact = "decimal(19,0)"
    cuts = (cuts.join(sides[0], "left").join(sides[1], "right").join(sizes, "lang")
            .withColumn("over", (1000 * F.col("a")).cast(exact) * F.col("n").cast(exact))
            .withColumn("under", F.col("l").cast(exact) * F.col("r").cast(exact))
            .withColumn("score", F.expr("over div under")))
    best = cuts.groupBy("key", "lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = best.select("key", "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.pmod("key", F.lit(64))).orderBy(*order)  # so that no task sorts a whole language
    best = best.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
