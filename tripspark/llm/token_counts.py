"""Token counts of documents under a unigram tokenizer.

A unigram tokenizer cuts a piece of text into the vocabulary tokens whose
log-probabilities have the highest sum.  The *forward score* of a prefix (its
best sum, and the number of tokens in that best cut) depends on the prefix
alone, so pieces that begin alike share it: the distinct pieces form a trie,
each trie node is scored once from its ancestors, and a piece's token count is
stored where it ends.  Sorted pieces are that trie in depth-first order, so a
stack of the current path's scores is all that is held.

The vocabulary file gives tokens by rank.  Their probabilities follow Zipf's
law over the ranks; single bytes are always in it, so every text has a cut.

Defined results: null and empty texts have no tokens; rows with equal or null
ids are kept as they are; other columns are left out; of cuts with equal sums
the one with the longest last token counts.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.arrays import offsets_of, text_slices
from tripspark.llm.byte_bpe import read_ranks
from tripspark.llm.pretokens import BYTE_LEVEL, Pieces

#: Counted pieces that a worker remembers before it starts afresh.
_REMEMBERED = 800_000


def zipf_scores(tokens: list[bytes]) -> dict[bytes, float]:
    """Log-probabilities proportional to 1 / (rank + 1)."""
    total = math.log(sum(1 / (i + 1) for i in range(len(tokens))))
    return {token: -math.log(i + 1) - total for i, token in enumerate(tokens)}


class UnigramCounter:
    def __init__(self, scores: dict[bytes, float]):
        # A token's endings that are no tokens themselves score NaN: the look
        # back from a prefix's end stops at the first string that ends no token.
        self.scores = {token[i:]: math.nan for token in scores for i in range(1, len(token))} | scores
        self.known, self.counts = Pieces(), np.zeros(0, np.int32)

    def count_pieces(self, pieces: list[bytes]) -> list[int]:
        """Tokens in the best cut of each piece."""
        scores, out = self.scores, [0] * len(pieces)
        best, tokens = [0.0], [0]  # of the path's prefixes
        previous = b""
        for number in sorted(range(len(pieces)), key=pieces.__getitem__):
            piece = pieces[number]
            shared, limit = 0, min(len(piece), len(previous))
            while shared < limit and piece[shared] == previous[shared]:
                shared += 1
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(piece) + 1):
                top, held = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    score = scores.get(piece[start:end])
                    if score is None:
                        break
                    score += best[start]
                    if score >= top:  # never true of NaN
                        top, held = score, tokens[start] + 1
                best.append(top)
                tokens.append(held)
            out[number] = tokens[-1]
            previous = piece
        return out

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens and pieces of each text."""
        if len(self.known) > _REMEMBERED:
            self.known, self.counts = Pieces(), np.zeros(0, np.int32)
        order, per_text, new = self.known.number(texts, BYTE_LEVEL)
        self.counts = np.concatenate([self.counts, np.array(self.count_pieces([p.encode() for p in new]), np.int32)])
        return np.diff(offsets_of(self.counts[order])[offsets_of(per_text)]), per_text


@cache
def _counter(path: str) -> UnigramCounter:
    return UnigramCounter(zipf_scores(read_ranks(path)))


def count_tokens(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``n_pieces`` (long).
    ``ranks``: a ``.tiktoken`` rank file that every executor can open."""
    def run(batches):
        for part in text_slices(batches, "text"):
            tokens, pieces = _counter(ranks).count(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(tokens), pa.array(pieces)],
                                             [id_col, "n_tokens", "n_pieces"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"`{id_col}` {kind}, n_tokens long, n_pieces long"))
