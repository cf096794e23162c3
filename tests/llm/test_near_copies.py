"""Groups of near copies: within a block, their links grow with the group, and the groups equal those of comparing all pairs.
All texts are made up for the tests."""

import random

import pytest

from tripspark.llm import jaccard_join


def near_copies(count):
    """Copies of one text with two changes each, so that about half of all pairs are similar enough."""
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(count):
        words = list(base)
        for place in rng.sample(range(5, 115), 2):
            words[place] = f"x{rng.random()}"
        texts.append(" ".join(words))
    return texts


def plain_groups(texts):
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    group, pairs = list(range(len(texts))), 0
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if 100 * shared >= 75 * (len(sets[i]) + len(sets[j]) - shared):
                pairs += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group, pairs


@pytest.mark.parametrize("block", [2048, 50])
def test_links_grow_with_the_group(spark, monkeypatch, block):
    monkeypatch.setattr("tripspark.llm.cells.BLOCK", block)
    links, join = [], jaccard_join.connected_components
    monkeypatch.setattr(jaccard_join, "connected_components", lambda spark, edges: links.append(edges.count()) or join(spark, edges))
    for count in (80, 160):
        texts = near_copies(count)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        groups, pairs = plain_groups(texts)
        assert [r.component_id for r in jaccard_join.near_duplicates(docs).orderBy("doc_id").collect()] == groups
        if count <= block:
            assert links[-1] < pairs
    # Only within one block: each pair of blocks of a larger cell adds links of its own.
    if count <= block:
        assert links[1] <= 2.5 * links[0]
