"""Token ids of a corpus in word-aligned binary form.

Documents lie in ascending id order.  Each file row is a *segment*: the
document ids, their token counts, and their token ids packed by Simple-8b.
A 64-bit word holds a 4-bit selector and as many ids as fit in 60 bits at one
width (60 one-bit ids down to a single 60-bit one).  Words start afresh every
``BLOCK`` ids, and ``block_words`` says at which word each block starts, so
blocks pack and unpack side by side.  An id of more than ``ESCAPE`` bits is
stored as the largest ``ESCAPE``-bit number, its value in ``escaped``.

Segments are Parquet rows in the cluster's shared store: Spark's commit makes
a file visible once, whichever executor wrote it.

Defined results: a null or empty text holds only the end token; rows with
equal ids are all kept, null ids come first; an empty table gives no files'
rows; other columns are left out.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripspark.llm.arrays import (SLICE_BYTES, binary_column, gather_runs, list_column, offsets_of,
                                  text_slices)
from tripspark.llm.pretokens import WORD_LEVEL, Pieces

#: Ids in a word by selector, and their width in bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BLOCK, ESCAPE = 256, 30
#: Encoded pieces that a worker remembers before it starts afresh.
_REMEMBERED = 800_000


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and the values of escaped ids."""
    large = (1 << ESCAPE) - 1
    escaped = ids[ids >= large].astype(np.int64)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros(blocks * BLOCK + 60, np.uint64)
    padded[:len(ids)] = np.minimum(ids, large)
    bits = np.zeros(len(padded), np.int8)
    bits[:] = np.ceil(np.log2(padded.astype(np.float64) + 1))
    bits[padded == 0] = 1
    # The selector at every place: the most ids of which none is wider than the selector's width.
    most, reach = bits.copy(), 1
    choice = np.full(len(ids), len(COUNTS) - 1, np.int8)
    for selector in range(len(COUNTS) - 1, -1, -1):
        while reach < COUNTS[selector]:
            most[:-reach] = np.maximum(most[:-reach], bits[reach:])
            reach += 1
        choice[most[:len(ids)] <= WIDTHS[selector]] = selector
    ends = np.minimum((np.arange(blocks) + 1) * BLOCK, len(ids))
    at, live = np.arange(blocks) * BLOCK, np.arange(blocks)
    words, owners = [], []
    while len(live):
        selector = choice[at].astype(np.int64)
        word = selector.astype(np.uint64) << np.uint64(60)
        for s in np.unique(selector).tolist():
            own = np.flatnonzero(selector == s)
            place = at[own, None] + np.arange(COUNTS[s])
            value = np.where(place < ends[live[own], None], padded[place], np.uint64(0))
            word[own] |= np.bitwise_or.reduce(value << (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64), axis=1)
        words.append(word)
        owners.append(live)
        at = at + COUNTS[selector]
        more = at < ends[live]
        at, live = at[more], live[more]
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), escaped
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    starts = offsets_of(np.bincount(owner, minlength=blocks))[:-1]
    return np.concatenate(words)[order].view(np.int64), starts.astype(np.int32), escaped


def unpack(words: np.ndarray, block_words: np.ndarray, escaped: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` ids that ``pack`` was given."""
    words = words.view(np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = COUNTS[selector]
    before = offsets_of(held)
    # A word's place in its block, then in the whole: blocks start at multiples of BLOCK.
    block = np.repeat(np.arange(len(block_words)), np.diff(np.append(block_words, len(words))))
    at = before[:-1] - before[block_words][block] + block * BLOCK
    out = np.zeros(len(block_words) * BLOCK + 60, np.int64)
    for s in np.unique(selector).tolist():
        own = np.flatnonzero(selector == s)
        shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        value = (words[own, None] >> shifts) & np.uint64((1 << int(WIDTHS[s])) - 1)
        place = at[own, None] + np.arange(COUNTS[s])
        inside = place < (block[own, None] + 1) * BLOCK  # a block's last word may be padded
        out[place[inside]] = value[inside]
    out = out[:total]
    out[out == (1 << ESCAPE) - 1] = escaped
    return out


class WordTokenizer:
    """Token ids by a ``tokenizers`` JSON file of the word-level BPE kind,
    each distinct piece encoded once.

    Below U+0250 the file's normalizer only lower-cases (composed letters stay
    as they are, white space never joins pieces), so the pieces of a
    lower-cased text can go to the library's BPE model one by one; the few
    texts with other characters go to the library whole."""

    _other = re.compile("[^\x00-\u024f]").search

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # The byte-level alphabet: printable bytes stand for themselves, the rest for U+0100 and up.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = [b for b in range(256) if b not in printable]
        self.alphabet = {b: 256 + i for i, b in enumerate(rest)}
        self._forget()

    def _forget(self) -> None:
        self.known = Pieces()
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _add(self, pieces: list[str]) -> None:
        tokenize, alphabet = self.tokenizer.model.tokenize, self.alphabet
        units = (piece if piece.isascii() and piece.isprintable() else
                 piece.encode().decode("latin-1").translate(alphabet) for piece in pieces)
        found = [[token.id for token in tokenize(unit)] for unit in units]
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts end to end, ``end_id`` after each, and each text's count."""
        if len(self.known) > _REMEMBERED:
            self._forget()
        other = [i for i, text in enumerate(texts) if not text.isascii() and self._other(text)]
        whole = self.tokenizer.encode_batch_fast([texts[i] for i in other], add_special_tokens=False)
        texts = [text.lower() for text in texts]
        for i in other:
            texts[i] = ""
        order, per_text, new = self.known.number(texts, WORD_LEVEL)
        self._add(new)
        starts = self.starts[order]
        sizes = self.starts[order + 1] - starts
        ids = gather_runs(self.ids, starts, sizes)
        ends = offsets_of(sizes)[offsets_of(per_text)[1:]]
        if other:  # their ids go where their empty texts stand
            at = np.repeat(ends[other], [len(x.ids) for x in whole])
            ids = np.insert(ids, at, list(chain.from_iterable(x.ids for x in whole)))
            more = np.zeros(len(texts), np.int64)
            more[other] = [len(x.ids) for x in whole]
            ends = ends + np.cumsum(more)
        return np.insert(ids, ends, end_id), np.diff(ends, prepend=0) + 1


@cache
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", segment_bytes: int = 8 * SLICE_BYTES) -> None:
    """Encode ``docs`` with the ``tokenizer`` file, ``end_id`` after each
    document, and write the segments below the new folder ``path``.  A segment
    covers about ``segment_bytes`` of text.  Documents are dealt by ranges of
    their ids, so partitions, segments and documents all ascend."""
    def run(batches):
        first = TaskContext.get().partitionId() << 32
        for k, part in enumerate(text_slices(batches, "text", segment_bytes)):
            ids, counts = _tokenizer(tokenizer).encode(part.column("text").to_pylist(), end_id)
            words, blocks, escaped = pack(ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([first + k]), pa.array([len(ids)]),
                pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id")),
                list_column(counts.astype(np.int32), np.array([0, len(counts)])),
                pa.array([words.tobytes()]), pa.array([blocks.tobytes()]), pa.array([escaped.tobytes()])], names)

    names = ["segment", "n_tokens", "ids", "counts", "words", "block_words", "escaped"]
    kind = docs.schema[id_col].dataType.simpleString()
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, f"segment long, n_tokens long, ids array<{kind}>, counts array<int>, "
                      "words binary, block_words binary, escaped binary")
     .write.parquet(path))


def read_token_files(segments: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files: its id, ``start`` (tokens of all
    documents before it) and ``tokens`` (its ids as little-endian unsigned
    32-bit integers, end token included).  Only the segments' totals are
    summed in one place, one small row each."""
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                base, ids, counts, words, blocks, escaped = (batch.column(name)[row] for name in names)
                offsets = offsets_of(counts.values.to_numpy())
                tokens = unpack(np.frombuffer(words.as_py(), np.int64), np.frombuffer(blocks.as_py(), np.int32),
                                np.frombuffer(escaped.as_py(), np.int64), offsets[-1]).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(offsets[:-1] + base.as_py()),
                     binary_column(tokens.view(np.uint8), offsets * 4)], [id_col, "start", "tokens"])

    names = ["base", "ids", "counts", "words", "block_words", "escaped"]
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    bases = segments.select("segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    kind = segments.schema["ids"].dataType.elementType.simpleString()
    return (segments.join(bases, "segment").select(*names)
            .mapInArrow(run, f"`{id_col}` {kind}, start long, tokens binary"))
