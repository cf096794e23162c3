"""Web archives: pages written as WARC 1.1 files and read back.

*Writing.*  Each page is a ``response`` record that holds an HTTP answer with
the page in chunks (``Transfer-Encoding: chunked``).  Of pages with the same
content of at least ``LEAST_REVISIT`` bytes, that with the smallest id is the
response; the others are ``revisit`` records that refer to it and hold no
content.  An answer longer than ``SEGMENT_BYTES`` is cut into segments: the
first stays in the response, the others follow in ``continuation`` records,
the last of which states the total length.

*Reading.*  Records in one piece are decoded where they are read.  Segments
are grouped by the record that they continue, put in order of their numbers,
and joined if none is missing and the total length is right.  Then the chunks
are joined and the content's digest is tested.  A damaged record raises an
error that says what is wrong with it.

Spark's text writer puts the files in place, so that a lost task leaves none
behind, and each file is small enough to be read by one task.

Defined results: a null page has empty content; a page without an id is
always a response and is read back without one; rows that repeat an id have a
record each, and where they hold the smallest id of a group of copies, all of
them are responses; no rows give no records; other columns are left out.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripspark.llm.cells import by_ids
from tripspark.llm.tables import written

#: Content shorter than this is stored again rather than referred to.
LEAST_REVISIT = 100
#: Longest block of one record.
SEGMENT_BYTES = 32 << 10
#: Content bytes in one chunk of an HTTP answer.
CHUNK_BYTES = 8 << 10
#: A file is closed once it holds this much.
FILE_BYTES = 16 << 20

_END = b"\r\n\r\n"
_ANSWER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + _END
_REVISIT = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(content: bytes) -> bytes:
    """``content`` framed in chunks: each after its length in hexadecimal, with an empty one at the end."""
    parts = [content[i:i + CHUNK_BYTES] for i in range(0, len(content), CHUNK_BYTES)] + [b""]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in parts)


def unchunked(framed: bytes) -> bytes:
    """The content of a chunked answer's body."""
    parts, at = [], 0
    while True:
        line = framed.find(b"\r\n", at)
        size = int(framed[at:line].split(b";")[0], 16) if line > 0 else -1
        at = line + 2 + size
        if size < 0 or framed[at:at + 2] != b"\r\n":
            raise ValueError("a chunk's length does not fit its content")
        if size == 0:
            return b"".join(parts)
        parts.append(framed[at - size:at])
        at += 2


def _record(kind: str, record_id: str, block: bytes, fields: dict[str, object]) -> bytes:
    """One record, without the two line ends that close it."""
    lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"Content-Length: {len(block)}"]
    lines += [f"{name}: " + str(value).replace("\r", "%0D").replace("\n", "%0A") for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + _END + block


def page_records(page_id: object, url: str | None, html: bytes, digest: str, first: object, date: str,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """A page's records: a revisit of page ``first`` if that is given, else a response and its continuations."""
    record_id = f"<{uuid.uuid4().urn}>"
    about = {"WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page_id,
             "Content-Type": "application/http;msgtype=response"}
    if first is not None:
        yield _record("revisit", record_id, _REVISIT, {**about, "WARC-Profile": _PROFILE, "Refers-To-Page-ID": first})
        return
    block = _ANSWER + chunked(html)
    if len(block) <= segment_bytes:
        yield _record("response", record_id, block, about)
        return
    yield _record("response", record_id, block[:segment_bytes], {**about, "WARC-Segment-Number": 1})
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        total = len(block) if start + segment_bytes >= len(block) else None
        yield _record("continuation", f"<{uuid.uuid4().urn}>", block[start:start + segment_bytes], {
            "WARC-Date": date, "WARC-Segment-Origin-ID": record_id, "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total})


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   segment_bytes: int = SEGMENT_BYTES, file_bytes: int = FILE_BYTES) -> None:
    """Writes the pages as WARC files into the new folder ``path``."""
    html = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest")).withColumn("mark", F.xxhash64("digest"))
    long = written(rows.where(F.length("html") >= LEAST_REVISIT).select("id", "digest"), "page-digests")
    copied = long.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # With its content's mark, a repeated id tells its rows apart.
    revisits = written(long.join(copied, "digest").where("id > first")
                       .select("id", F.xxhash64("digest").alias("mark"), "first").distinct(), "page-copies")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def files(batches):
        held, size = [], 0
        for batch in batches:
            for page in range(batch.num_rows):
                for record in page_records(*(batch.column(c)[page].as_py() for c in ("id", "url", "html", "digest", "first")),
                                           date, segment_bytes):
                    held.append(record)
                    size += len(record)
                    if size >= file_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array([_END.join(held)])], ["file"])
                        held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([_END.join(held)])], ["file"])

    (by_ids(rows, revisits, "left", ["id", "mark"]).mapInArrow(files, "file binary")
     .select(F.col("file").cast("string"))  # the writer passes the bytes on as they are
     .write.option("lineSep", _END.decode()).option("maxRecordsPerFile", 1).text(path))


def parsed(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields and block of each record in a file."""
    at = 0
    while at < len(content):
        body = content.find(_END, at) + 4
        version, *lines = content[at:body - 4].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        at = body + int(fields["Content-Length"])
        if not version.startswith("WARC/") or content[at:at + 4] != _END:
            raise ValueError(f"record {fields.get('WARC-Record-ID')} does not end where its length says")
        yield fields, content[body:at]
        at += 4


_FIELDS = {"id": "Page-ID", "url": "WARC-Target-URI", "record_type": "WARC-Type", "payload_digest": "WARC-Payload-Digest",
           "refers_to": "Refers-To-Page-ID"}
_RECORD = "id string, url string, record_type string, payload_digest string, refers_to string, payload binary"


def _content(fields: dict[str, str], block: bytes) -> dict[str, object]:
    """A whole record as a row; a revisit has no payload."""
    row = {name: fields.get(field) for name, field in _FIELDS.items()}
    row["payload_digest"] = row["payload_digest"].removeprefix("sha256:")
    row["payload"] = None
    if row["record_type"] == "response":
        row["payload"] = unchunked(block[block.index(_END) + 4:])
        if hashlib.sha256(row["payload"]).hexdigest() != row["payload_digest"]:
            raise ValueError(f"record {fields['WARC-Record-ID']} has other content than its digest says")
    return row


def reassembled(segments: list[tuple[dict[str, str], bytes]]) -> dict[str, object]:
    """The row of a record whose segments come in any order."""
    segments = sorted(segments, key=lambda s: int(s[0]["WARC-Segment-Number"]))
    fields, total = segments[0][0], segments[-1][0].get("WARC-Segment-Total-Length")
    block = b"".join(s[1] for s in segments)
    numbers = [int(s[0]["WARC-Segment-Number"]) for s in segments]
    if numbers != list(range(1, len(segments) + 1)) or total is None or int(total) != len(block):
        raise ValueError(f"record {fields['WARC-Record-ID']} lacks a segment: found {numbers}, {len(block)} of {total} bytes")
    return _content(fields, block)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page in the WARC files of folder ``path``: ``id``, ``url``, ``record_type``, ``payload_digest``,
    ``refers_to`` (the id of the page that a revisit repeats) and ``payload`` (null for revisits)."""
    files = spark.read.format("binaryFile").load(path).select("content")
    schema = pa.schema([pa.field(c, pa.string()) for c in _FIELDS] + [pa.field("payload", pa.binary())])

    segment = pa.schema([("origin", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])

    def records(batches):
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist([_content(fields, block) for fields, block in parsed(content.as_py())
                                                  if "WARC-Segment-Number" not in fields], schema)

    def segments(batches):
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist(
                    [{"origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), "fields": list(fields.items()),
                      "block": block} for fields, block in parsed(content.as_py()) if "WARC-Segment-Number" in fields], segment)

    def joined(table):
        parts = [(dict(row["fields"]), row["block"]) for row in table.to_pylist()]
        return pa.Table.from_pylist([reassembled(parts)], schema)

    cut = files.mapInArrow(segments, "origin string, fields map<string,string>, block binary")
    return files.mapInArrow(records, _RECORD).unionByName(cut.groupBy("origin").applyInArrow(joined, _RECORD))
