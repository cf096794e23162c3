"""Each corpus operator on small invented documents, against plain versions.

The rows hold nulls, empty texts, copies, near copies, very long texts and
columns whose names clash with those the operators use.  All names, numbers
and addresses in them are made up for the tests."""

import hashlib
import os
import random
import re
import time
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripspark.llm import (byte_bpe, exact_dedup, jaccard_join, line_dedup, mixing, personal_data, quality_classifier,
                           quality_rules, token_counts, token_files)
from tripspark.llm.jobs import tokenizer_file
from tripspark.llm.pretokens import BYTE_LEVEL

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, n long, key string, size long"
RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
WORD = "[^\x20\x09-\x0d]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts():
    rng = random.Random(7)
    words = ["".join(rng.choice("aeioutrnsé") for _ in range(rng.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)).replace(" a ", ".\n")
    base = [prose(rng.randint(60, 200)) for _ in range(40)]
    near = [t.replace(words[k], "Zz", 1) for k, t in enumerate(base[:15])]
    junk = ["$$$ ".join(prose(60).split()) for _ in range(6)] + ["the cat sat " * 40]
    odd = [None, "", " \n\t ", "one two three", "One two THREE", "x" * 40_000, prose(20_000), "it's 42 𝒳𝒴 中文 é\x00\x1c"]
    return base + near + base[:5] + [base[0].upper()] * 8 + junk + odd


@pytest.fixture(scope="module")
def rows():
    return [(i, t, [None, "en", "fr"][i % 3], [None, "s1", "s2", "s3"][i % 4], len(t or ""), 1, 2, "k", 3)
            for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def labels(docs):
    return docs.select(F.col("doc_id").alias("id"), (~F.coalesce(F.col("text").contains("$$$"), F.lit(False))).alias("good"))


def test_byte_bpe_equals_tiktoken_and_decodes(docs, rows):
    library = tiktoken.Encoding("own", pat_str=BYTE_LEVEL, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(byte_bpe.read_ranks(RANKS))})
    coded = byte_bpe.encode(docs, RANKS)
    ids = {r.doc_id: r.token_ids for r in coded.collect()}
    assert ids == {i: library.encode_ordinary(t or "") for i, t, *_ in rows}
    assert {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode(coded, RANKS).collect()} == {
        i: (t or "").encode() for i, t, *_ in rows}


def test_token_files_hold_the_librarys_ids_in_order(spark, docs, rows, tmp_path):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path, 2, segment_bytes=20_000)
    read = token_files.read_token_files(spark.read.parquet(path)).collect()
    start = 0
    for found, (i, text, *_) in zip(sorted(read), rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found.doc_id, found.start) == (i, start)
        assert bytes(found.tokens) == b"".join(x.to_bytes(4, "little") for x in ids)
        start += len(ids)


def test_packed_ids_unpack(spark):
    import numpy as np
    rng = np.random.default_rng(2)
    for high in (1, 2, 50_000, 1 << 40):
        for n in (0, 1, token_files.BLOCK, 5_001):
            ids = rng.integers(0, high, n)
            assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


def test_token_counts_equal_a_plain_search(docs, rows):
    scores = token_counts.zipf_scores(byte_bpe.read_ranks(RANKS))
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, RANKS).collect()}
    import regex
    split = regex.compile(BYTE_LEVEL).findall
    for i, text, *_ in rows:
        if len(text or "") > 3_000:
            continue
        total = 0
        for piece in (p.encode() for p in split(text or "")):
            best = [(0.0, 0)]
            for end in range(1, len(piece) + 1):
                best.append(max((best[s][0] + scores[piece[s:end]], -s, best[s][1] + 1)[::2] for s in range(end)
                                if piece[s:end] in scores))
            total += best[-1][1]
        assert found[i] == total


def test_exact_duplicates(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[lower(text)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want


def test_directory_splits_until_buckets_fit(spark):
    index = spark.range(4_000).select(F.xxhash64("id").alias("key"))
    depths = [r.depth for r in exact_dedup.directory(index, capacity=100).select("depth").distinct().collect()]
    assert min(depths) >= 5 and max(depths) <= 7


def test_index_keeps_each_text_once_in_the_bucket_of_its_key(spark):
    texts = spark.range(3_000).selectExpr("id", "concat('text ', if(id % 3 = 0, 0, id)) as text")
    slots, index = exact_dedup.build_index(texts, capacity=100)
    rows = index.collect()
    assert len(rows) == 2_001 and max(Counter((r.depth, r.bucket) for r in rows).values()) <= 100
    assert all((r.key % 2**64) >> (64 - r.depth) == r.bucket for r in rows)
    assert [(r.keep_id, r.group_size) for r in rows if r.group_size > 1] == [(2_997, 1_000)]
    assert slots.select("depth", "bucket").distinct().count() == len({(r.depth, r.bucket) for r in rows})


def shingles(text):
    words = re.findall(WORD, lower(text))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets, group = {i: shingles(t) for i, t, *_ in rows}, {i: i for i, *_ in rows}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                group[max(x, y)] = min(x, y)
    assert {tuple(r) for r in jaccard_join.near_duplicates(docs).collect()} == {(i, len(s), find(i)) for i, s in sets.items()}


def test_tree_search_keeps_every_pair_within_the_bound():
    import numpy as np
    rng = np.random.default_rng(3)
    points = rng.poisson(rng.uniform(0.2, 2, (300, 1)), (300, jaccard_join.GROUPS)).astype(np.int32)
    points[150:] = points[:150] + (rng.random((150, jaccard_join.GROUPS)) < 0.05)
    n = points.sum(axis=1)
    found = set(zip(*(x.tolist() for x in jaccard_join.tree_pairs(points[:40], n[:40], points, n)), strict=True))
    assert found == {(a, b) for a in range(40) for b in range(300)
                     if np.minimum(points[a], points[b]).sum() >= -(-3 * (n[a] + n[b]) // 7)}


def test_lines_within_two_edits_are_dropped(spark):
    line = "the quick brown fox jumps over the lazy dog"
    rows = [(3, f"{line}\nshort\nshort"), (1, f"another line that has nothing near it\n{line.replace('quick', 'quack')}"),
            (2, f"  {line.replace('fox ', 'fx ')}s"), (4, line.replace("brown", "green")), (5, None), (6, "")]
    found = line_dedup.duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.dropped for r in found} == {1: [], 2: [0], 3: [0, 2], 4: [], 5: [], 6: []}


def test_short_lines_are_dropped_as_exact_repeats_only(spark):
    rows = [(1, "Home\n\nAbout us\nx"), (2, "Hope\n Home \n\nx"), (3, "About us\nAbout us.\nHome"), (None, "x\ny")]
    found = line_dedup.duplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.dropped for r in found} == {1: [], 2: [1, 3], 3: [0, 2], None: [0]}


def test_rules_keep_good_documents_and_count_exactly(docs, rows, labels, monkeypatch):
    monkeypatch.setattr(quality_rules, "RISK", 0.99)  # few labels prove only a large risk; each rule gets a quarter
    found = {r.doc_id: r for r in quality_rules.apply_rules(docs, labels).collect()}
    for i, text, *_ in rows:
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        covered = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        assert tuple(found[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        len(lines) - len(set(lines)), len(covered),
                                        len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert found[i].kept == (not found[i].base_failed and "$$$" not in text)


def test_mix_meets_targets(docs, rows, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 2_000)
    monkeypatch.setattr(mixing, "SHARD_WORDS", 10_000)
    mixed = mixing.mix(docs).collect()
    assert sorted(mixed) == sorted(mixing.mix(docs).collect())
    taken, target, shards, largest = Counter(), {}, Counter(), Counter()
    for r in mixed:
        assert r.size == len(re.findall(WORD, rows[r.doc_id][1] or "")) and r.taken == r.size * len(r.shards) <= 2 * r.size
        taken[rows[r.doc_id][3]] += r.taken
        target[rows[r.doc_id][3]] = r.target
        largest[rows[r.doc_id][3]] = max(largest[rows[r.doc_id][3]], r.size)
        shards.update(r.shards)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    # Documents are taken whole: a source may miss its target by half of its largest one.
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 for s in target) and len(shards) > 1


def test_a_long_document_does_not_keep_a_source_from_its_target(spark):
    rng = random.Random(11)
    sizes = [5_000] + [rng.randint(20, 700) for _ in range(60)]
    found = mixing.mix(spark.createDataFrame([(i, "w " * n, "s") for i, n in enumerate(sizes)],
                                             "doc_id long, text string, source string")).collect()
    assert abs(sum(r.taken for r in found) - found[0].target) <= sum(sizes) / len(sizes) / 2


def test_classifier_finds_held_out_junk(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choice("aeiourtn") for _ in range(rng.randint(2, 8))) for _ in range(60))
    rows = [(i, prose() if i % 3 else prose().replace(" ", "### "), "en", "s", 300) for i in range(600)] + [(600, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 3 > 0) for i in range(300)], "id long, good boolean")
    kept = {r.doc_id: r.kept for r in quality_classifier.classify(docs, labels).collect()}
    assert len(kept) == 601 and sum(kept[i] == (i % 3 > 0) for i in range(300, 600)) >= 295
    assert all(r.kept for r in quality_classifier.classify(docs, labels.limit(0)).collect())


def test_every_unlabelled_document_takes_part_in_training(spark):
    import numpy as np
    rng = np.random.default_rng(5)
    good = np.arange(30_400) % 2
    views = [rng.normal(2.5 * good[:, None] - 1.25, 1, (len(good), n)).astype(np.float32) for n in (4, 3)]
    known, rest = [x[:400] for x in views], [x[400:] for x in views]
    table = spark.createDataFrame([(a, b) for a, b in zip(*(x.tolist() for x in rest), strict=True)],
                                  "content array<float>, metadata array<float>").repartition(3)
    judges = [quality_classifier.fit(x, good[:400]) for x in known]
    found = quality_classifier.fit_all([(x, good[:400]) for x in known],
                                       lambda w: quality_classifier.pseudo_sums(table, judges, w), judges)
    limit = np.log(quality_classifier.SURE / (1 - quality_classifier.SURE))
    for v in (0, 1):
        odds = quality_classifier.log_odds(rest[1 - v], judges[1 - v])
        sure = np.abs(odds) >= limit
        assert sure.sum() > 20_000
        plain = quality_classifier.fit(np.concatenate([known[v], rest[v][sure]]), np.concatenate([good[:400], odds[sure] > 0]))
        assert found[v] == pytest.approx(plain, abs=1e-5)


def test_context_finds_unseen_identifiers(spark):
    rows = [(i, f"Please charge card number 4{i:03}0000 0000 00{i:02} now") for i in range(100)]  # one in ten passes the check
    known = [(a, b) for a, b in rows if personal_data.fixed_forms(b)]
    rng = random.Random(1)
    more = []
    while len(more) < 60:
        digits = "4" + "".join(rng.choice("0123456789") for _ in range(15))
        if personal_data.luhn(digits):
            more.append((1000 + len(more), f"Please charge card number {digits} now"))
    rows = known + more + [(5000, "Please charge card number 4000-12X4-99 now"), (5001, "part 1234567890 of the list"), (5002, None)]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.seed, s.start, s.end) for s in found[5000]] == [("card", False, 26, 38)]
    assert found[5001] == [] and found[5002] == []


def test_context_finds_numbers_written_in_groups(spark):
    # All numbers are made up for the test.
    rows = [(i, f"Please charge card number 4{i:03} 0000 0000 00{i % 100:02} now, or call my phone +1 (555) 010-{i:04} then")
            for i in range(400)]
    rows = [(i, t) for i, t in rows if len(personal_data.fixed_forms(t)) == 2]
    rows += [(5000, "Please charge card number 4111 1111 1111 1112 now"), (5001, "or call my phone (555) 010-9999 then"),
             (5002, "one of the parts 4111 2222 3333 4445 here")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.seed, s.start, s.end) for s in found[5000]] == [("card", False, 26, 45)]
    assert [(s.kind, s.seed, s.start, s.end) for s in found[5001]] == [("phone", False, 17, 31)]
    assert found[5002] == []


@pytest.mark.parametrize("text, values", [  # made-up numbers
    ("card 4111 1111-1111 1112, 2027", ["4111 1111-1111 1112"]), ("4111 1111 1111 1112 4222 2222 2222 2223", ["4111 1111 1111 1112", "4222 2222 2222 2223"]),
    ("(555) 010-9999.", ["(555) 010-9999"]), ("(see 555.010.9999)", ["555.010.9999"]), ("0049 (0)171 1234567", ["0049 (0)171 1234567"]),
    ("5550109999 24 hours", ["5550109999"]), ("12 4111111111111112 27", ["4111111111111112"]), ("1234567 10.0.0.1 89", ["1234567"]),
    ("12 men. 34 women, 5 dogs", []), ("user@host 12 345", ["user@host", "12 345"]), ("4000-12X4-99 1", ["4000-12x4-99"])])
def test_candidates_are_whole_numbers(text, values):
    assert [m["value"] for m in personal_data.mentions(text) if m["kind"] is None] == values


@pytest.mark.parametrize("text, spans", [
    ("a.b@mail.example.org, x@y", [(0, "email", 20)]), ("at 1.2.3.256 or 10.0.0.1.", [(16, "ip", 24)]),
    ("4111 1111-1111 1111", [(0, "card", 19)]), ("+1 (555) 010-9999 and +12", [(0, "phone", 17)]), ("@@a@b.c", [(2, "email", 7)])])
def test_fixed_forms(text, spans):
    assert personal_data.fixed_forms(text) == spans


def test_long_words_take_time_in_proportion():
    start = time.process_time()
    assert personal_data.mentions("x" * 1_000_000 + " " + "字" * 1_000_000) == []
    assert [m["value"] for m in personal_data.mentions("7" + "x" * 1_000_000 + "12345")] == ["7" + "x" * 1_000_000 + "12345"]
    assert time.process_time() - start < 5


def test_context_words_are_whole():
    found = personal_data.mentions("a" * 100 + " card 123456, " + "code card 123457")
    assert [m["context"] for m in found] == [None, "code card"]


def test_empty_tables(docs, labels):
    none, ids = docs.limit(0), labels.limit(0)
    for found in (byte_bpe.encode(none, RANKS), token_counts.count_tokens(none, RANKS), exact_dedup.exact_duplicates(none),
                  jaccard_join.near_duplicates(none), line_dedup.duplicate_lines(none), quality_rules.apply_rules(none, ids),
                  mixing.mix(none), quality_classifier.classify(none, ids), personal_data.find_personal_data(none)):
        assert found.count() == 0
