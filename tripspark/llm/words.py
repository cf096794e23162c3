"""Hashes of a text batch's words and word shingles, computed on its bytes.

Words are runs of characters other than the space and U+0009 to U+000D, with
A-Z lower-cased.  A word's hash is a polynomial of its bytes modulo 2**64, cut
out of a running sum over the whole batch, then mixed; a shingle's hash is a
weighted sum of its words' hashes, mixed again.  Different shingles collide
about once in 10**19 pairs.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from tripspark.llm.arrays import SLICE_BYTES, bytes_of, offsets_of

_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers have inverses
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, np.uint64(base))
    powers[0] = 1
    return np.multiply.accumulate(powers)


_kept_powers = cache(_powers)


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64.  Those that a usual
    slice of texts needs are kept, those for longer texts aren't."""
    return _kept_powers(base, SLICE_BYTES + 1)[:count] if count <= SLICE_BYTES + 1 else _powers(base, count)


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words end to end, and each text's offset among them."""
    data, offsets = bytes_of(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]  # a word ends with its text
    first[cuts] = inside[cuts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers(pow(_BASE, -1, 1 << 64), len(data))[starts]
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles end to
    end, and each text's offset among them.  A text with fewer words has its
    whole word sequence as the one shingle, one without words has none."""
    words, offsets = word_hashes(texts)
    weights = powers(_BASE, size + 1)[1:]
    padded = np.concatenate([words, np.zeros(size - 1, np.uint64)])
    sums = sum((padded[k:k + len(words)] * weights[k] for k in range(size)), np.zeros(len(words), np.uint64))
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(mix(sums[a:b - size + 1])))
        else:
            sets.append(mix((words[a:b] * weights[:b - a]).sum(keepdims=True)) if b > a else words[:0])
    return np.concatenate([words[:0], *sets]), offsets_of(np.array([len(s) for s in sets]))
