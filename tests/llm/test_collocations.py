"""Frequent phrases and their scores against plain counting.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tripspark.llm import collocations as C
from tripspark.llm.phrase_tries import PhraseTrie


def plain_counts(rows):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    return counts, sizes


def plain_collocations(rows, least, top):
    found = []
    for lang, counts in (both := plain_counts(rows))[0].items():
        n = both[1][lang]
        frequent = {p: f for p, f in counts.items() if f >= least}
        always = {p[i:j] for p, f in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1)
                  if j - i < len(p) and counts[p[i:j]] <= f}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in always:
                score, k = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["Aa", "b", "été", "dd", "e-e", "中文", "g"]
    texts = [" ".join(rng.choices(words, [9, 7, 5, 3, 2, 1, 1], k=rng.randint(0, 60))).replace("g g", "g, g") for _ in range(300)]
    texts += ["one two three four five six. " * 20] * 3 + [None, "", " \t ", "...", "a\x00b\tc", "x" * 5000, "b " * 4000]
    return [([None, "en", "fr"][i % 3], text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("shard, stretch", [(1 << 20, 1 << 22), (40, 500)])
def test_collocations_equal_plain_counting(spark, rows, monkeypatch, shard, stretch):
    monkeypatch.setattr(C, "STRETCH", stretch)
    docs = spark.createDataFrame([(*r, 1, "w", 2) for r in rows], "lang string, text string, key long, word string, n long")
    found = C.collocations(docs.repartition(4), least=12, top=50, shard=shard)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 12, 50)


def test_no_frequent_phrase_gives_no_rows(spark):
    docs = spark.createDataFrame([("en", "a b c"), (None, None)], "lang string, text string")
    assert C.collocations(docs).collect() == []
    assert C.collocations(docs.limit(0)).collect() == []


def test_trie_finds_each_phrase_at_each_place():
    rng = np.random.default_rng(2)
    words = np.unique(rng.integers(1, 1 << 63, 3000).astype(np.uint64))
    text = words[(rng.pareto(0.7, 50_000) * 3).astype(int) % len(words)]
    text[rng.integers(0, len(text), 500)] = 0
    for length in (1, 2, 3):
        windows = np.lib.stride_tricks.sliding_window_view(text, length)
        phrases = np.unique(windows[(windows != 0).all(axis=1)], axis=0)[::2]
        number = {tuple(p): i for i, p in enumerate(phrases.tolist())}
        at, found = PhraseTrie(phrases).find(text)
        expected = [(i, number[tuple(w)]) for i, w in enumerate(windows.tolist()) if tuple(w) in number]
        assert list(zip(at.tolist(), found.tolist())) == expected
