"""The conversation trie and subtree totals against plain versions.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from tripspark.llm import conversation_trie as T
from tripspark.llm.tree_totals import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth long, id long"


def plain_trie(turns, convs=()):
    """The same nodes, built from whole conversations in memory."""
    rows = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            rows[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(r[2:] for r in sorted(rows[c])) for c in {*rows, *convs}}
    members, ends, kids = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, path in sorted(paths.items()):
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                kids[path[:depth - 1]].add(path[:depth])
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        totals[path] = (sum(totals[k][0] for k in kids[path]) or 1, own + sum(totals[k][1] for k in kids[path]))
    return sorted((m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(kids[p]), *totals[p],
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p, m in members.items())


def found(trie):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(T, "BLOCK", 7)  # so that conversations take several blocks
    rng = random.Random(3)
    turns = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 40])):
            text = rng.choice(["yes", "no", "é" * 3, None]) if turn < 3 else f"same {turn}"
            turns.append((conv, turn, rng.choice(["user", "user", None]) if turn < 2 else "bot", text, 5, 6))
    turns += [(100, None, "user", "first", 0, 0), (100, 0, "user", "then", 0, 0), (100, 0, "bot", "then", 0, 0)]
    turns += [(101, 4, "user", "twice", 0, 0)] * 2 + [(None, 1, "user", "nobody's", 0, 0)]
    convs = [0, 101, 200, 201, None]
    rows = spark.createDataFrame(turns, SCHEMA).repartition(5)
    listed = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert found(T.prefix_trie(rows, listed)) == plain_trie(turns, [c for c in convs if c is not None])
    assert found(T.prefix_trie(rows)) == plain_trie(turns)
    assert found(T.prefix_trie(rows.limit(0))) == []


def test_totals_of_chains_combs_and_bushes(spark):
    rng = random.Random(5)
    parent, depth = {0: None}, {0: 0}
    for i in range(1, 900):  # a long chain, a comb on it, and random twigs; and a second root
        parent[i] = i - 1 if i < 300 else i - 300 if i < 500 else None if i == 500 else rng.randrange(i)
        depth[i] = 0 if parent[i] is None else depth[parent[i]] + 1
    totals = {i: [i, 1] for i in parent}
    for i in sorted(parent, key=depth.get, reverse=True):
        if parent[i] is not None:
            totals[parent[i]] = [a + b for a, b in zip(totals[parent[i]], totals[i])]
    rows = spark.createDataFrame([(i, p, depth[i], i, 1) for i, p in parent.items()],
                                 "id long, parent long, depth long, value long, one long")
    assert {r.id: [r.value, r.one] for r in subtree_totals(rows, ["value", "one"]).collect()} == totals
