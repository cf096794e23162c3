"""A document quality classifier trained by co-training.

Two views describe a document: its *content* (how often a character of one
kind follows one of another kind, and how varied its words are) and its
*metadata* (language, source, length, missing fields).  Each view has its own
logistic regression.  They start from the labelled documents; then, round by
round, each labels the unlabelled documents of which it is sure and hands them
to the other.  Both are calibrated on labelled documents kept aside, and a
document's score adds their evidence: the sum of the log odds less the log odds
of the base rate.  All documents are scored.

Fitting uses at most ``LABELLED`` labelled documents, chosen by a hash of their
ids, and all unlabelled ones.  The latter stay in Spark: tasks sum their part of
each Newton step, so only the sums, of a fixed size, reach the driver.

Defined results: a null text is scored as an empty one; rows with equal or
null ids are scored one by one; without labels of both kinds nothing can be
told apart, and all documents are kept with a score of 1; other columns are
left out.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.arrays import bytes_of, list_column, text_slices
from tripspark.llm.tables import written
from tripspark.llm.words import word_hashes

LABELLED, ROUNDS = 20_000, 3
#: A view is sure of a label from this probability on.
SURE = 0.98
#: Slots for the hashed values of each metadata field.
SLOTS = 32
#: Documents with at least this probability of being good are kept.
KEEP = 0.5
VIEWS = ("content", "metadata")


def _kinds() -> np.ndarray:
    """The kind of every byte."""
    kinds = np.zeros(256, np.int64)  # 0: control characters
    kinds[128:] = 1  # letters outside ASCII, mostly
    for kind, characters in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                       b" \t", b"\n\r", b".,;:'\"()-", b"!?", b"#*$%&|<>@^~=+/\\_[]{}`"), 2):
        kinds[list(characters)] = kind
    return kinds


_KINDS = _kinds()
_N = int(_KINDS.max()) + 1


def content_view(texts: pa.Array) -> np.ndarray:
    """A row per text: square roots of the shares of byte-kind pairs, the
    share of distinct words, and the logarithm of the word count."""
    data, offsets = bytes_of(texts)
    rows = len(texts)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    kinds = _KINDS[data]
    inside = owner[1:] == owner[:-1]
    code = (owner[:-1] * _N * _N + kinds[:-1] * _N + kinds[1:])[inside]
    pairs = np.bincount(code, minlength=rows * _N * _N).reshape(rows, -1)
    words, at = word_hashes(texts)
    counts = np.diff(at)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(at[:-1], at[1:], strict=True)], float)
    return np.column_stack([np.sqrt(pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1)),
                            distinct / np.maximum(counts, 1) ** 0.8, np.log1p(counts)]).astype(np.float32)


def metadata_view(fields: list[pa.Array], lengths: pa.Array) -> np.ndarray:
    """A row per document: hashed field values, and its length."""
    size = np.log1p(np.maximum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False), 0).astype(float))
    out = np.zeros((len(lengths), SLOTS * len(fields) + 2), np.float32)
    out[:, -2], out[:, -1] = size, size * size
    for k, field in enumerate(fields):
        values = field.cast(pa.string()).dictionary_encode(null_encoding="encode")
        slots = np.array([zlib.crc32(str(v).encode()) % SLOTS for v in values.dictionary.to_pylist()], np.int64)
        out[np.arange(len(out)), k * SLOTS + slots[values.indices.to_numpy()]] = 1
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    """A row per list of the column; all lists have one length."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Gradient and Hessian of the log likelihood at ``w``, as one matrix whose
    first row is the gradient."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return np.vstack([x.T @ (y - p), (x * (p * (1 - p) + 1e-9)[:, None]).T @ x])


def _step(sums: np.ndarray, w: np.ndarray, ridge: float) -> np.ndarray:
    """Newton's step from ``w`` under a ridge penalty that spares the intercept."""
    penalty = np.append(np.full(len(w) - 1, ridge), 1e-6)
    return np.linalg.solve(sums[1:] + np.diag(penalty), sums[0] - penalty * w)


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge logistic regression, by Newton's method."""
    return fit_all([(x, y)], lambda weights: [0.0], [np.zeros(x.shape[1] + 1)], ridge)[0]


def fit_all(known: list[tuple[np.ndarray, np.ndarray]], more: Callable[[list[np.ndarray]], list[np.ndarray]],
            weights: list[np.ndarray], ridge: float = 1.0) -> list[np.ndarray]:
    """Several regressions at once, from ``weights`` on.  ``more``: gives, at
    some weights, the sums over the rows that aren't among the ``known``."""
    for _ in range(50):
        steps = [_step(_sums(x, y, w) + rest, w, ridge)
                 for (x, y), rest, w in zip(known, more(weights), weights, strict=True)]
        sizes = [np.abs(step).max() for step in steps]
        weights = [w + step * min(1, 5 / max(size, 1e-9)) for w, step, size in zip(weights, steps, sizes, strict=True)]
        if max(sizes) < 1e-6:
            break
    return weights


def log_odds(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


def pseudo_sums(rows: DataFrame, judges: list[np.ndarray], weights: list[np.ndarray]) -> list[np.ndarray]:
    """For each view, the sums at its ``weights`` over the unlabelled documents
    that the other view, with its weights in ``judges``, is sure of."""
    limit = np.log(SURE / (1 - SURE))

    def run(batches):
        total = [np.zeros((len(w) + 1, len(w))) for w in weights]
        for batch in filter(len, batches):
            views = [_matrix(batch.column(v)) for v in VIEWS]
            odds = [log_odds(x, w) for x, w in zip(views, judges, strict=True)]
            for v, x in enumerate(views):
                sure = np.abs(odds[1 - v]) >= limit
                total[v] += _sums(x[sure], odds[1 - v][sure] > 0, weights[v])
        flat = np.concatenate([t.ravel() for t in total])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["place", "value"])

    found = rows.select(*VIEWS).mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    ends = np.cumsum([(len(w) + 1) * len(w) for w in weights])
    flat = np.zeros(ends[-1])
    flat[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return [part.reshape(-1, len(w)) for part, w in zip(np.split(flat, ends[:-1]), weights, strict=True)]


def co_train(views: list[np.ndarray], good: np.ndarray, unlabelled: DataFrame, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Calibrated weights per view.  ``views``: the labelled documents, a matrix
    per view; ``unlabelled``: the others, a column per view."""
    aside = np.arange(len(good)) % 4 == 3
    known = [(x[~aside], good[~aside]) for x in views]

    def calibrated(weights):
        scales = [fit(log_odds(x[aside], w)[:, None], good[aside], 1e-3) for x, w in zip(views, weights, strict=True)]
        return [np.append(w[:-1] * a, w[-1] * a + b) for w, (a, b) in zip(weights, scales, strict=True)]

    weights = [fit(x, y) for x, y in known]
    for _ in range(rounds):
        judges = calibrated(weights)
        weights = fit_all(known, lambda w, judges=judges: pseudo_sums(unlabelled, judges, w), weights)
    return calibrated(weights)


def classify(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             fields: tuple[str, ...] = ("lang", "source"), length_col: str = "n_chars") -> DataFrame:
    """One row per document: its id, ``score`` (probability of being good) and
    ``kept``.  ``labels``: ``id, good`` (boolean)."""
    names = [f"field_{k}" for k in range(len(fields))]

    def run(batches):
        for part in text_slices(batches, "text", 1 << 20):
            both = content_view(part.column("text")), metadata_view([part.column(n) for n in names], part.column("length"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *(list_column(v.ravel(), np.arange(len(v) + 1) * v.shape[1]) for v in both)],
                ["id", "content", "metadata"])

    kind = docs.schema[id_col].dataType.simpleString()
    seen = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(length_col).alias("length"),
                               *(F.col(f).alias(n) for f, n in zip(fields, names, strict=True)))
                   .mapInArrow(run, f"id {kind}, content array<float>, metadata array<float>"), "quality-views")

    labels = labels.where("good is not null and id is not null").groupBy("id").agg(F.min("good").alias("good"))
    known = seen.join(labels, "id").orderBy(F.xxhash64("id"), "id").limit(LABELLED).toArrow()
    good = known.column("good").to_numpy().astype(float)
    if min((good == 1).sum(), (good == 0).sum()) < 8:
        return seen.select(F.col("id").alias(id_col), F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    weights = co_train([np.stack(known.column(v).to_numpy()) for v in VIEWS], good,
                       written(seen.join(labels, "id", "left_anti").select(*VIEWS), "quality-unlabelled"))
    base = np.log(good.mean() / (1 - good.mean()))

    def score(batches):
        for batch in filter(len, batches):
            odds = sum(log_odds(_matrix(batch.column(v)), w) for v, w in zip(VIEWS, weights, strict=True)) - base
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(1 / (1 + np.exp(-odds)))], ["id", "score"])

    return (seen.mapInArrow(score, f"id {kind}, score double")
            .select(F.col("id").alias(id_col), "score", (F.col("score") >= KEEP).alias("kept")))
