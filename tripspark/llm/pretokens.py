"""Cutting texts into the pieces that a tokenizer encodes separately.

The split patterns use Unicode classes.  Python's ``re`` is several times
faster than the ``regex`` library but lacks those classes, so it gets them
spelled out for the basic plane; texts with characters beyond it go to
``regex``.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain, islice

import numpy as np
import regex

#: Contractions, runs of letters, digits or other marks with the space before them, white space.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same without white space, digits one by one.
WORD_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Code points with the Unicode property White_Space.
WHITE_SPACE = r"\t-\r \x85\xa0  -     　"


@cache
def _ranges(category: str) -> str:
    """The basic plane's characters of a Unicode category, as text for ``re``."""
    member = np.array([unicodedata.category(chr(c))[0] == category for c in range(0x10000)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], member, [False]]).astype(np.int8)))
    return "".join(f"\\u{a:04x}-\\u{b - 1:04x}" for a, b in edges.reshape(-1, 2))


@cache
def splitter(pattern: str) -> Callable[[str], list[str]]:
    """A function that returns the matches of ``pattern`` in a text."""
    plain = (pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{WHITE_SPACE}{_ranges('L')}{_ranges('N')}]")
             .replace(r"\p{L}", f"[{_ranges('L')}]").replace(r"\p{N}", f"[{_ranges('N')}]")
             .replace(r"\S", f"[^{WHITE_SPACE}]").replace(r"\s", f"[{WHITE_SPACE}]"))
    fast, full = re.compile(plain).findall, regex.compile(pattern.replace(r"\s", r"\p{White_Space}")
                                                          .replace(r"\S", r"\P{White_Space}")).findall
    beyond = re.compile("[\U00010000-\U0010ffff]").search
    return lambda text: full(text) if beyond(text) else fast(text)


class Pieces(dict):
    """Numbers for pieces, in the order of their first occurrence."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number

    def number(self, texts: Iterable[str], pattern: str) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """The number of each piece of the texts, the count of pieces in each
        text, and the pieces not seen before."""
        before, split = len(self), splitter(pattern)
        found = [split(text) for text in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(found)), np.int64, int(counts.sum()))
        return numbers, counts, list(islice(self, before, None))
