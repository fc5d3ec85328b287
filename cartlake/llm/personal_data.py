"""Personal data in texts: fixed forms first, then identifiers that only their context
gives away.

E-mail and IP addresses, card and phone numbers of a regular form are the seeds, and so are
secrets behind a telling word, such as ``token = "..."``. The words in front of a seed are a
pattern, and so is the last of them alone. Patterns that introduce many different seeds of a
kind are trusted, and other identifiers behind them are accepted as that kind; these in turn
support further patterns. Spark scores the graph of patterns and identifiers round by
round; only the finished patterns go back to the texts' candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import small_batches
from cartlake.llm.components import cut

#: kinds with a regular form
KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
_SECRET_WORDS = frozenset("token secret password passwd apikey key".split())
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: what may be an identifier: an address without a dotted domain, or a run of digits
_CANDIDATE = re.compile(r"[^\s@<>()\",;]++@[^\s@<>()\",;]+|(?<![0-9A-Za-z])[(+]?[0-9](?:[ ().-]{0,2}[0-9]){5,}(?![0-9A-Za-z])")
#: what may be a secret: 16 or more letters and digits mixed, neither an address nor part of a path
_MIXED = re.compile(r"(?<![\w+/@.-])(?=[0-9_+/-]*+[A-Za-z])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}+={0,2}(?![\w@]|\.\w)")
_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT = 80


def _luhn(digits: str) -> bool:
    total = sum(int(x) for x in digits[-1::-2]) + sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from their @ so that long words cost no more than reading."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def regular_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything with a regular form, by kind and place."""
    spans = [("email", a, b) for a, b in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m.group().split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m.group())) <= 19 and _luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return spans


def _pattern(text: str, start: int) -> str | None:
    """The last two words in front of a place, or the only one, lower-case, from the
    nearest line that has any."""
    for line in reversed(text[max(0, start - _CONTEXT):start].lower().splitlines()):
        if words := _WORD.findall(line):
            return " ".join(words[-2:])
    return None


def _possible_kinds(value: str) -> list[str]:
    if "@" in value:
        return ["email"]
    count = len(_digits(value))
    return [kind for kind, least, most in (("card", 13, 19), ("phone", 7, 15)) if least <= count <= most]


def mentions(text: str, regular: list[tuple[str, int, int]]) -> list[dict]:
    """Seeds and candidates with their value and pattern; a candidate is listed under
    every kind whose form it could have."""
    taken = sorted((start, end) for _, start, end in regular)

    def free(form: re.Pattern) -> Iterator[re.Match]:
        behind = 0
        for match in form.finditer(text):
            start, end = match.span()
            while behind < len(taken) and taken[behind][1] <= start:
                behind += 1
            if not any(a < end and b > start for a, b in taken[behind:behind + len(KINDS)]):
                yield match

    found = [(kind, start, end, True) for kind, start, end in regular]
    found += [(kind, *match.span(), False) for match in free(_CANDIDATE) for kind in _possible_kinds(match.group())]
    found += [(SECRET, *match.span(), False) for match in free(_MIXED)]
    return [{"kind": kind, "start": start, "end": end, "pattern": pattern,
             "seed": seed or (kind == SECRET and pattern.split()[-1] in _SECRET_WORDS),
             "value": text[start:end].lower() if kind in ("email", SECRET) else _digits(text[start:end])}
            for kind, start, end, seed in found if (pattern := _pattern(text, start))]


def trusted_patterns(found: DataFrame, min_values: int, min_share: float, rounds: int) -> DataFrame:
    """``(kind, pattern)`` of the patterns that introduce at least ``min_values`` known
    values of a kind, which are at least ``min_share`` of all the values they introduce.
    ``found(kind, pattern, value, seed)`` is the graph; values count once, however many
    copies of a text repeat them."""
    edges = cut(found.groupBy("kind", "pattern", "value").agg(F.max("seed").alias("known")))
    accepted = None
    for _ in range(rounds):
        patterns = (edges.groupBy("kind", "pattern")
                    .agg(F.count_if("known").alias("known_values"), F.count("*").alias("n"))
                    .where((F.col("known_values") >= min_values) & (F.col("known_values") >= min_share * F.col("n")))
                    .select("kind", "pattern"))
        patterns = cut(patterns)
        count = patterns.count()
        if count == accepted:
            break
        accepted = count
        # what a trusted pattern introduces is known wherever else it appears
        values = edges.join(patterns, ["kind", "pattern"]).select("kind", "value").distinct()
        edges = cut(edges.join(values.withColumn("new", F.lit(True)), ["kind", "value"], "left")
                    .select("kind", "pattern", "value", (F.col("known") | F.col("new").isNotNull()).alias("known")))
    return patterns


def find_personal_data(docs: DataFrame, min_values: int = 5, min_share: float = 0.5,
                       rounds: int = 4) -> DataFrame:
    """``(doc_id, regular, discovered)`` per row of ``docs(doc_id, text)``: spans as arrays
    of ``(kind, start, end)`` in characters, the end exclusive, by kind and place.

    ``regular`` spans have the fixed form of their kind; ``discovered`` ones stand behind a
    pattern that the corpus ties to that kind, or are secrets behind a telling word. Null text counts as empty. Repeated rows are
    returned as often as they occur and count once as evidence."""
    spans = "array<struct<kind: string, start: long, end: long>>"
    schema = pa.schema({"doc_id": pa.int64(), "row": pa.int64(), "regular": pa.list_(pa.struct(
        {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})), "mentions": pa.list_(pa.struct(
            {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "seed": pa.bool_(),
             "pattern": pa.string(), "value": pa.string()}))})

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for doc_id, row, text in zip(*(batch.column(i) for i in range(3))):
                text = text.as_py() or ""
                regular = regular_spans(text)
                out.append({"doc_id": doc_id.as_py(), "row": row.as_py(), "mentions": mentions(text, regular),
                            "regular": [{"kind": k, "start": a, "end": b} for k, a, b in regular]})
            yield pa.RecordBatch.from_pylist(out, schema)

    narrow = small_batches(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = cut(narrow.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text").mapInArrow(
        batches, f"doc_id long, row long, regular {spans}, mentions array<struct<kind: string, start: long, "
                 "end: long, seed: boolean, pattern: string, value: string>>"))
    # the last word is a pattern too: what stands before a label like "Phone:" is often a name
    both = F.array_distinct(F.array("pattern", F.substring_index("pattern", " ", -1)))
    each = (found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
            .withColumn("pattern", F.explode(both)))
    patterns = trusted_patterns(each, min_values, min_share, rounds)
    kinds = F.array(*map(F.lit, (*KINDS, SECRET)))
    order = F.array_position(kinds, F.col("kind"))
    labelled = each.where((F.col("kind") == SECRET) & F.col("seed"))
    new = (each.where("not seed").join(patterns, ["kind", "pattern"]).unionByName(labelled)
           .groupBy("row", "start", "end").agg(F.min_by("kind", order).alias("kind"))
           .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("new")))
    by_kind = F.array_sort(F.transform("new", lambda s: F.struct(
        F.array_position(kinds, s["kind"]).alias("order"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    discovered = F.transform(by_kind, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(new, "row", "left").select(
        "doc_id", "regular", F.coalesce(discovered, F.array().cast(spans)).alias("discovered"))
