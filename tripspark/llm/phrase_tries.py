"""Double-array tries of phrases, through which all positions of a text move at once.

A phrase is a sequence of 64-bit word codes.  A trie first numbers its own
words, then spells each number in digits of ``DIGIT_BITS`` bits, so that a node
has few children and the arrays pack well, however many words there are.  The
child of state ``s`` under digit ``d`` is ``base[s] + d``, if ``check`` has
``s`` there.
"""

from __future__ import annotations

import numpy as np

DIGIT_BITS = 8
_DIGITS = 1 << DIGIT_BITS
_FREE, _ROOT = -1, -2


class PhraseTrie:
    """The phrases in the rows of ``phrases``, all of one length and different."""

    def __init__(self, phrases: np.ndarray):
        self.words, numbers = np.unique(phrases, return_inverse=True)
        self.length, self.size = phrases.shape[1], len(phrases)
        self.digits = max(1, -(-len(self.words).bit_length() // DIGIT_BITS))
        self.base = np.zeros(_DIGITS, np.int32)
        self.check = np.full(_DIGITS, _FREE, np.int32)
        self.check[0] = _ROOT
        states = np.zeros(len(phrases), np.int64)
        for word in numbers.reshape(phrases.shape).T:
            for digit in self._spelled(word):
                edges, where = np.unique(states << DIGIT_BITS | digit, return_inverse=True)
                states = self._placed(edges >> DIGIT_BITS, edges & _DIGITS - 1)[where]
        self._grow(0)  # any digit can now be added to any base
        self.number = np.full(len(self.check), -1, np.int32)
        self.number[states] = np.arange(len(phrases))

    def _spelled(self, numbers: np.ndarray) -> list[np.ndarray]:
        """The numbers' digits, the highest first."""
        return [numbers >> DIGIT_BITS * place & _DIGITS - 1 for place in range(self.digits - 1, -1, -1)]

    def _grow(self, places: int) -> int:
        """Adds free places at the end, and returns the first."""
        start = len(self.check)
        self.base = np.append(self.base, np.zeros(places + _DIGITS, np.int32))
        self.check = np.append(self.check, np.full(places + _DIGITS, _FREE, np.int32))
        return start

    def _placed(self, parents: np.ndarray, digits: np.ndarray) -> np.ndarray:
        """Places for all children of some nodes, sorted by parent, such that no two share one."""
        first = np.concatenate([[True], parents[1:] != parents[:-1]])
        family = np.cumsum(first) - 1
        sizes = np.bincount(family)
        bases = np.zeros(len(sizes), np.int64)
        # Families of several children get new ground with room to spare.  Of those that clash, the first
        # stays and the others try again further on.
        for least in _DIGITS >> np.arange(DIGIT_BITS):
            left = (sizes >= least) & (sizes < 2 * least)
            while left.any():
                width = min(_DIGITS, 2 * int(least) ** 2)
                count = int(left.sum())
                bases[left] = self._grow(width * count) + width * np.arange(count)
                rows = np.flatnonzero(left[family])
                at = bases[family[rows]] + digits[rows]
                clash = np.ones(len(rows), bool)
                clash[np.unique(at, return_index=True)[1]] = False
                lost = np.zeros(len(sizes), bool)
                lost[family[rows[clash]]] = True
                won = ~lost[family[rows]]
                self.check[at[won]] = parents[rows[won]]
                left &= lost
        # Only children fill the gaps.
        rows = np.flatnonzero(sizes[family] == 1)
        free = np.flatnonzero(self.check == _FREE)[:len(rows)]
        if len(free) < len(rows):
            more = len(rows) - len(free)
            free = np.append(free, self._grow(more) + np.arange(more))
        self.check[free] = parents[rows]
        bases[family[rows]] = free - digits[rows]
        self.base[parents[first]] = bases
        return bases[family] + digits

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places in ``codes`` where a phrase starts, in order, and the phrases' numbers."""
        symbols = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        known = self.words[symbols] == codes
        digits = [d.astype(np.uint8) for d in self._spelled(symbols)]
        at = np.flatnonzero(known[:max(0, len(codes) - self.length + 1)])
        states = np.zeros(len(at), np.int32)
        for step in range(self.length):
            if step:
                going = known[at + step]
                at, states = at[going], states[going]
            for digit in digits:
                after = self.base[states] + digit[at + step]
                going = self.check[after] == states
                at, states = at[going], after[going]
        return at, self.number[states]
