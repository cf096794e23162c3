"""Byte-level BPE: texts to token ids and back.

A text is cut into pieces by the tokenizer's split pattern.  In each piece
the adjacent pair of tokens with the lowest rank merges first, the leftmost
of equals.  A segment tree over the piece's byte positions holds the lowest
(rank, position); a merge changes at most three leaves (the merged pair, the
token that went, the pair before), each a logarithmic walk to the root.  All
distinct pieces of a batch run side by side as rows of NumPy arrays, so a
step costs a few array operations for thousands of pieces.

Defined results: a null or empty text has no tokens and decodes to no bytes;
rows with equal or null ids are kept as they are; other columns are left out.
"""

from __future__ import annotations

import base64
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.arrays import (binary_column, bytes_of, gather_runs, list_column, offsets_of,
                                  text_slices)
from tripspark.llm.pretokens import BYTE_LEVEL, Pieces

_NONE = np.iinfo(np.int64).max
#: Byte positions that one group of pieces may hold; wider pieces run alone.
_GROUP = 1 << 16
#: Encoded pieces that a worker remembers from batch to batch before it starts afresh.
_REMEMBERED = 200_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a ``.tiktoken`` rank file, by rank."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[i] for i in range(len(ranked))]


class ByteBpe:
    """Encoder and decoder for one list of tokens, the place being the rank."""

    def __init__(self, tokens: list[bytes], pattern: str = BYTE_LEVEL):
        self.pattern = pattern
        rank = {token: i for i, token in enumerate(tokens)}
        pairs = {(rank[t[:i]] << 32) + rank[t[i:]]: r for t, r in rank.items() for i in range(1, len(t))
                 if t[:i] in rank and t[i:] in rank}
        self._pairs = np.array(sorted(pairs), np.int64)
        self._merged = np.array([pairs[p] for p in self._pairs.tolist()] + [_NONE], np.int64)
        self._single = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        self._vocabulary = pa.array(tokens, pa.binary())
        self._bytes, self._starts = bytes_of(self._vocabulary)
        self._forget()

    def _forget(self) -> None:
        self._known = Pieces()
        self._known_ids, self._known_at = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merged token; ``_NONE`` where it isn't one or a side is missing (-1)."""
        key = (left << 32) + right
        at = np.searchsorted(self._pairs, key)
        at[(left < 0) | (right < 0) | (self._pairs[np.minimum(at, len(self._pairs) - 1)] != key)] = len(self._pairs)
        return self._merged[at]

    def _merge(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces end to end, and their counts.  ``width``: a power of two, the longest size at least."""
        rows = len(starts)
        place = np.arange(width)
        live = place < sizes[:, None]
        token = np.full((rows, width + 2), -1, np.int64)  # a missing neighbour on either side: places width and -1
        token[:, :width][live] = self._single[gather_runs(data, starts, sizes)]
        after = np.broadcast_to(np.arange(1, width + 3), (rows, width + 2)).copy()
        after[np.arange(rows), sizes - 1] = width
        before = np.broadcast_to(np.arange(-1, width + 1), (rows, width + 2)).copy()
        tree = np.full((rows, 2 * width), _NONE)
        rank = self._rank(token[:, :width], token[:, 1:width + 1])
        tree[:, width:] = np.where(rank < _NONE, rank * width + place, _NONE)
        for level in range(width.bit_length() - 2, -1, -1):
            tree[:, 1 << level:2 << level] = tree[:, 2 << level:4 << level].reshape(rows, -1, 2).min(axis=2)
        active = np.flatnonzero(tree[:, 1] < _NONE)
        while len(active):
            rank, at = np.divmod(tree[active, 1], width)
            gone = after[active, at]
            follows, leads = after[active, gone], before[active, at]
            token[active, at], token[active, gone] = rank, -1
            live[active, gone] = False
            after[active, at], before[active, follows] = follows, at
            row = np.concatenate([active, active, active])
            leaf = np.concatenate([gone, at, np.maximum(leads, 0)])
            left = np.concatenate([np.full(len(active), -1), rank, token[active, leads]])
            right = np.concatenate([np.full(len(active), -1), token[active, follows], rank])
            first = np.concatenate([np.zeros(2 * len(active), bool), leads < 0])  # nothing before: its leaf is the pair's own
            row, leaf, left, right = row[~first], leaf[~first], left[~first], right[~first]
            new = self._rank(left, right)
            tree[row, width + leaf] = np.where(new < _NONE, new * width + leaf, _NONE)
            node = (width + leaf) >> 1
            while node[0]:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                node >>= 1
            active = active[tree[active, 1] < _NONE]
        return token[:, :width][live], live.sum(axis=1)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces end to end, and their counts."""
        data, offsets = bytes_of(pieces)
        sizes = np.diff(offsets)
        whole = pc.index_in(pieces.cast(pa.binary()), self._vocabulary).fill_null(-1).to_numpy()
        counts = (whole >= 0).astype(np.int64)
        found = [(np.flatnonzero(whole >= 0), whole[whole >= 0].astype(np.int64))]
        rest = np.flatnonzero((whole < 0) & (sizes > 0))
        widths = 1 << np.ceil(np.log2(np.maximum(sizes[rest], 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            group, step = rest[widths == width], max(1, _GROUP // width)
            for i in range(0, len(group), step):
                part = group[i:i + step]
                ids, n = self._merge(data, offsets[part], sizes[part], width)
                counts[part] = n
                found.append((part, ids))
        starts = offsets_of(counts)
        ids = np.empty(starts[-1], np.int32)
        for part, values in found:
            ids[gather_runs(np.arange(starts[-1]), starts[part], counts[part])] = values
        return ids, counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts end to end, and each text's offset among them."""
        if len(self._known) > _REMEMBERED:
            self._forget()
        order, per_text, new = self._known.number(texts, self.pattern)
        ids, counts = self.encode_pieces(pa.array(new, pa.string()))
        self._known_ids = np.concatenate([self._known_ids, ids])
        self._known_at = np.concatenate([self._known_at, self._known_at[-1] + np.cumsum(counts)])
        starts = self._known_at[order]
        sizes = self._known_at[order + 1] - starts
        return gather_runs(self._known_ids, starts, sizes), offsets_of(sizes)[offsets_of(per_text)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of the texts end to end, and each text's offset among them."""
        starts = self._starts[ids]
        sizes = self._starts[ids + 1] - starts
        return gather_runs(self._bytes, starts, sizes), offsets_of(sizes)[offsets]


@cache
def _bpe(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text",
           decoded: bool = False) -> DataFrame:
    """One row per document: its id and ``token_ids`` (array of int); with
    ``decoded``, also the bytes that these ids decode to.  ``ranks``: a
    ``.tiktoken`` rank file that every executor can open."""
    def run(batches):
        for part in text_slices(batches, "text"):
            bpe = _bpe(ranks)
            ids, offsets = bpe.encode(part.column("text").to_pylist())
            columns = [part.column("id"), list_column(ids, offsets)]
            if decoded:
                columns.append(binary_column(*bpe.decode(ids, offsets)))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "token_ids"] + ["decoded"] * decoded
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, token_ids array<int>" + ", decoded binary" * decoded
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """One row per document: its id and the ``decoded`` bytes of its token ids (null: none)."""
    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            counts = pc.list_value_length(ids).fill_null(0).to_numpy()
            flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), binary_column(*_bpe(ranks).decode(flat, offsets_of(counts)))], [id_col, "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(run, f"`{id_col}` {kind}, decoded binary"))
