"""Pages through web archives and back.  All pages and addresses are made up for the tests."""

import hashlib

import pytest

from tripspark.llm import web_archives as W

SCHEMA = "page_id long, url string, html string, id long, digest string, first long"


def page(i, html, url="http://example.org/a"):
    return (i, url, html, 1, "d", 2)


def read_back(spark, rows, path, **sizes):
    W.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), path, **sizes)
    return [r.asDict() for r in W.read_archives(spark, path).collect()]


def test_pages_come_back_whole_and_copies_refer_to_the_smallest_id(spark, tmp_path):
    long = "<p>naïve 中文 \r\n\r\nWARC/1.1\r\n</p>" * 3000
    same = "<html>" + "copy " * 30
    rows = [page(1, long), page(2, None), page(3, ""), page(4, "short"), page(5, "short"), page(9, same), page(7, same),
            page(8, same), page(None, same), page(10, "x" * 99), page(11, "x" * 99), page(12, "y" * 100), page(13, "y" * 100),
            page(14, "no address", None), page(15, "odd address", "http://e.org/\r\nX: 1")]
    found = read_back(spark, rows, f"{tmp_path}/a", segment_bytes=1000, file_bytes=5000)
    assert len(found) == len(rows)
    texts = {r[0]: (r[2] or "").encode() for r in rows}
    first = {9: "7", 8: "7", 13: "12"}
    for row in found:
        i = None if row["id"] is None else int(row["id"])
        assert row["payload_digest"] == hashlib.sha256(texts[i]).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (("revisit", first[i]) if i in first else ("response", None))
        assert row["payload"] == (None if i in first else texts[i])
    assert {r["url"] for r in found if r["id"] == "14"} == {None}


def test_repeated_rows_and_an_empty_table(spark, tmp_path):
    same = "z" * 200
    found = read_back(spark, [page(1, same)] * 2 + [page(2, same)] * 2 + [page(2, "other " * 40)], f"{tmp_path}/a")
    assert sorted((r["id"], r["record_type"], len(r["payload"] or "")) for r in found) == [
        ("1", "response", 200), ("1", "response", 200), ("2", "response", 240), ("2", "revisit", 0), ("2", "revisit", 0)]
    assert read_back(spark, [], f"{tmp_path}/b") == []


def test_damage_is_reported():
    records = list(W.page_records(1, "u", b"q" * 5000, hashlib.sha256(b"q" * 5000).hexdigest(), None, "2001-01-01T00:00:00Z", 2000))
    segments = [next(W.parsed(r + b"\r\n\r\n")) for r in records]
    assert W.reassembled(segments[::-1])["payload"] == b"q" * 5000
    for damaged in (segments[:-1], segments[:1] + segments[2:], segments[1:]):
        with pytest.raises((ValueError, KeyError)):
            W.reassembled(damaged)
    with pytest.raises(ValueError):
        list(W.parsed(records[0][:-1] + b"\r\n\r\n"))
    with pytest.raises(ValueError):
        W.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
