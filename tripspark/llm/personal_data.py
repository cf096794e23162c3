"""Personal data in texts: fixed forms, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers of the usual
forms are found directly.  They are also the seeds of a bootstrap that finds
identifiers of other forms (a card number with a wrong digit, an account name
without a domain) by what stands before them:

- Every other word with at least ``DIGITS`` digits or an ``@`` is a candidate.
  Words of digits, hyphens, dots and brackets that follow each other on a line
  are one number, written in groups: ``4111 1111 1111 1112``, ``(555) 010-9999``.
- A *pattern* is the two words before a mention.  Its score for a kind is the
  lower confidence limit of the share of its mentions that are known instances
  of that kind, so patterns of few mentions score low.
- A *candidate's* score for a kind is that of its best pattern.  Those that
  reach ``SURE`` count as known in the next round, and lend their patterns
  their support.

The graph of patterns and instances lives in Spark tables; it holds mentions,
not texts.  After ``ROUNDS`` rounds all mentions of the accepted candidates
are added to the seeds' spans.

Defined results: null and empty texts have no spans; rows with equal or null
ids are searched one by one; other columns are left out.  Places count code
points, ends are exclusive.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.llm.arrays import text_slices
from tripspark.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
DIGITS, SURE, ROUNDS = 5, 0.8, 3
#: Most digits of a card and of a phone number, and those from which a word isn't just a group of a number.
CARD_DIGITS, PHONE_DIGITS, WHOLE = 19, 15, 10
#: Characters before a mention in which its two context words are sought.
_CONTEXT = 80

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# A run of digits is read once: possessive, and from its first digit only.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARK = re.compile("[0-9@]")
_TRIM = ".,;:!?\"'()[]{}<>"
_GROUP = re.compile(r"\+?[0-9][0-9().-]*")
_GAP = re.compile(r"[ ()-]{1,3}")


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of addresses: from each ``@`` back over the name, on over the domain."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _NAME:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end))
        at = text.find("@", max(at + 1, end))
    return found


def fixed_forms(text: str) -> list[tuple[int, str, int]]:
    """``start, kind, end`` of the fixed forms, by start and kind."""
    spans = [(a, 0, b) for a, b in emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= CARD_DIGITS and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= PHONE_DIGITS]
    return [(a, KINDS[k], b) for a, k, b in sorted(spans)]


def _before(text: str, start: int) -> str | None:
    """The two words before a place, in lower case; null if they don't lie
    whole within the ``_CONTEXT`` characters before it."""
    first = max(0, start - _CONTEXT)
    words = _WORD.findall(text[first:start])
    if first and words and _WORD.match(text, first - 1, first) and _WORD.match(text, first):
        del words[0]  # cut in two
    return " ".join(words[-2:]).lower() if len(words) > 1 else None


def _with_brackets(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the brackets at its ends whose partners are inside it."""
    more = text.count("(", start, end) - text.count(")", start, end)
    return start - (more < 0 and text[start - 1:start] == "("), end + (more > 0 and text[end:end + 1] == ")")


def _candidates(text: str, covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of the candidates outside the sorted spans ``covered``."""
    found, i, reach = [], 0, 0
    last = total = 0  # digits of the word before, if it's a group of a number, and of that number so far
    for word in _WORD.finditer(text):
        if not _MARK.search(word[0]):
            continue
        value = word[0].strip(_TRIM)
        start = word.end() - len(word[0].lstrip(_TRIM))
        end = start + len(value)
        while i < len(covered) and covered[i][0] < end:
            reach = max(reach, covered[i][1])
            i += 1
        if start < reach:  # inside or across a fixed form
            last = 0
            continue
        digits, group = sum(c.isdigit() for c in value), _GROUP.fullmatch(value)
        if (0 < last < WHOLE and group and value[0] != "+" and _GAP.fullmatch(text, found[-1][1], start)
                and total + digits <= (PHONE_DIGITS if digits >= WHOLE else CARD_DIGITS)):
            total += digits
            found[-1] = found[-1][0], end, total >= DIGITS
        else:
            total = digits
            found.append((start, end, digits >= DIGITS or "@" in value[1:-1]))
        last = digits if group else 0
    return [_with_brackets(text, a, b) for a, b, enough in found if enough]


def mentions(text: str) -> list[dict]:
    """The fixed forms, and the candidates (without a kind) outside them."""
    if not _MARK.search(text):
        return []
    spans = fixed_forms(text)
    spans += [(a, None, b) for a, b in _candidates(text, sorted((a, b) for a, _, b in spans))]
    spans.sort(key=lambda s: (s[0], s[1] is None, KINDS.index(s[1]) if s[1] else 0))
    return [{"start": start, "end": end, "kind": kind, "value": text[start:end].lower(), "context": _before(text, start)}
            for start, kind, end in spans]


def _accepted(found: DataFrame) -> DataFrame:
    """``value, found_kind`` of the candidates that the bootstrap accepts.
    ``found``: ``value, context, kind`` of all mentions."""
    edges = written(found.where("context is not null").groupBy("context", "value", "kind").agg(F.count("*").alias("n")),
                    "personal-edges")
    known = edges.where("kind is not null").select("value", "kind").distinct()
    accepted = None
    for _ in range(ROUNDS):
        # Every value counts once for a pattern, so one value repeated proves nothing.
        pairs = edges.select("context", "value").distinct()
        totals = pairs.groupBy("context").agg(F.count("*").alias("all"))
        hits = pairs.join(known, "value").groupBy("context", "kind").agg(F.count("*").alias("hits"))
        share, n, z = F.col("hits") / F.col("all"), F.col("all"), 1.96
        limit = ((share + z * z / (2 * n) - z * F.sqrt(share * (1 - share) / n + z * z / (4 * n * n))) / (1 + z * z / n))
        patterns = hits.join(totals, "context").select("context", "kind", limit.alias("score")).where(F.col("score") >= SURE)
        accepted = written(edges.where("kind is null").select("context", "value").join(patterns, "context")
                           .groupBy("value").agg(F.max(F.struct("score", "kind")).alias("best"))
                           .select("value", F.col("best.kind").alias("kind")), "personal-accepted")
        known = edges.where("kind is not null").select("value", "kind").union(accepted).distinct()
    return accepted.withColumnRenamed("kind", "found_kind")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, and ``spans`` (array of ``start``,
    ``kind``, ``end``, ``seed``) in order of start and kind.  ``seed``: of a
    fixed form, not found by context."""
    def run(batches):
        for part in text_slices(batches, "text"):
            found = [mentions(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, kinds)], ["id", "found"])

    kinds = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string()), ("value", pa.string()),
                                ("context", pa.string())]))
    kind = docs.schema[id_col].dataType.simpleString()
    found = written(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                    .mapInArrow(run, f"id {kind}, found array<struct<start:int,end:int,kind:string,value:string,context:string>>")
                    .withColumn("row", F.monotonically_increasing_id()), "personal-mentions")
    every = found.select("row", F.inline("found"))
    order = lambda k: F.array_position(F.array(*map(F.lit, KINDS)), F.col(k))
    more = (every.where("kind is null").join(_accepted(every.select("value", "context", "kind")), "value")
            .groupBy("row").agg(F.collect_list(F.struct("start", order("found_kind").alias("k"), "end", F.lit(False).alias("seed"))).alias("more")))
    seeds = F.transform(F.filter("found", lambda m: m["kind"].isNotNull()), lambda m: F.struct(
        m["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), m["kind"]).alias("k"), m["end"].alias("end"),
        F.lit(True).alias("seed")))
    spans = F.sort_array(F.concat(seeds, F.coalesce("more", F.slice(seeds, 1, 0))))
    return (found.join(more, "row", "left")
            .select(F.col("id").alias(id_col), F.transform(spans, lambda s: F.struct(
                s["start"].alias("start"), F.element_at(F.array(*map(F.lit, KINDS)), s["k"].cast("int")).alias("kind"),
                s["end"].alias("end"), s["seed"].alias("seed"))).alias("spans")))
