"""Removal of long passages that occur more than once, by a depth-limited radix sort of
the corpus's suffixes.

Suffixes matter only through their first ``length`` bytes: two that agree that far start
a repeated passage. They are sorted from the most significant digit down, and a group of
one leaves as soon as it is alone:

1. The first digit of a suffix is its anchor, the least of the ``ANCHOR``-byte grams in
   its first ``length`` bytes. Neighbouring suffixes share their anchor, so a whole run
   of them travels as one row. Equal prefixes have equal anchors at equal places.
2. The second digit is the run's content. A run that occurs twice repeats all its suffixes.
3. Only runs that share an anchor but differ go on to the last digit, the prefixes
   themselves. An anchor's runs are compared in one task; anchors with very many different
   runs are spread over the cluster, a row per prefix.

All prefixes of a run contain its anchor, so the repeated ones cover one unbroken span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import joined_batches
from cartlake.llm.components import cut

ANCHOR = 128
CROWDED = 10_000  # different runs of one anchor that a task compares by itself
FREQUENT = 10_000  # places of one run above which every task knows it, so that they stay spread
_PIECE = 1 << 20  # suffixes handled at once; longer texts are read in overlapping pieces
_LOW = np.uint64(_PIECE * 2 - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of concatenated strings from the hashes of their halves."""
    both = (left * _MIX + right) * _ODD
    return both ^ (both >> np.uint64(29))


def gram_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes at every position."""
    words = np.ndarray((len(text) - 7,), "<u8", buffer=text, strides=(1,))
    hashes = words * _ODD
    hashes ^= hashes >> np.uint64(32)
    size = 8
    while size < ANCHOR:
        hashes = _join(hashes[:-size], hashes[size:])
        size *= 2
    return hashes


def prefix_hashes(grams: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at every position, from overlapping grams."""
    count = len(grams) + ANCHOR - length
    places = [*range(0, length - ANCHOR, ANCHOR), length - ANCHOR]
    hashes = grams[:count]
    for place in places[1:]:
        hashes = _join(hashes, grams[place:place + count])
    return hashes


def _anchors(grams: np.ndarray, length: int) -> np.ndarray:
    """The place of the least gram within every ``length``-byte prefix, the first of ties."""
    width = length - ANCHOR + 1
    ranked = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    padded = np.concatenate([ranked, np.full(-len(ranked) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(grams) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1:width - 1 + count]) & _LOW).astype(np.int64)


def suffix_runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per piece of a text: start, number of suffixes, anchor hash and content hash of
    each run of suffixes with a common anchor."""
    for at in range(0, len(text) - length + 1, _PIECE):
        piece = text[at:at + _PIECE + length - 1]
        grams = gram_hashes(piece)
        anchors = _anchors(grams, length)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
        ends = np.append(starts[1:], len(anchors))
        contents = [xxhash.xxh3_64_intdigest(piece[a:b + length - 1])
                    for a, b in zip(starts.tolist(), ends.tolist())]
        yield (starts + at, ends - starts, grams[anchors[starts]].view(np.int64),
               np.array(contents, np.uint64).view(np.int64))


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """``(row, start, size, anchor, run)`` of every run of every text."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for start, size, anchor, run in suffix_runs(text.as_py(), length):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(start), row)), pa.array(start), pa.array(size),
                         pa.array(anchor), pa.array(run)], ["row", "start", "size", "anchor", "run"])

    return texts.where(F.length("content") >= length).mapInArrow(
        joined_batches(batches), "row long, start long, size long, anchor long, run long")


def _contents(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``(anchor, run, crowded, content)`` of the wanted runs, each from one text with it."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = []
            for text, runs in zip(batch.column(0), batch.column(1).to_pylist()):
                text, left = text.as_py(), {r["run"]: r["crowded"] for r in runs}
                for starts, sizes, anchors, names in suffix_runs(text, length):
                    for i in np.flatnonzero(np.isin(names, list(left))).tolist():
                        crowded = left.pop(int(names[i]), None)
                        if crowded is not None:
                            begin = int(starts[i])
                            found.append((anchors[i], names[i], crowded, text[begin:begin + int(sizes[i]) + length - 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], kind) for i, kind in
                 enumerate((pa.int64(), pa.int64(), pa.bool_(), pa.binary()))], ["anchor", "run", "crowded", "content"])

    by_text = wanted.groupBy("row").agg(F.collect_list(F.struct("run", "crowded")).alias("runs"))
    return texts.join(by_text, "row").select("content", "runs").mapInArrow(
        batches, "anchor long, run long, crowded boolean, content binary")


def _compare_in_tasks(contents: DataFrame, length: int) -> DataFrame:
    """``(anchor, run, low, high)``: the first and last repeated suffix of each run that
    has any. Every task reads its anchors one after another."""

    def compare(anchor: int, runs: list[int], texts: list[bytes]) -> list[tuple[int, int, int, int]]:
        hashes = [prefix_hashes(gram_hashes(text), length) for text in texts]
        _, group, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        marks, out, at = counts[group] > 1, [], 0
        for run, own in zip(runs, hashes):
            repeated = np.flatnonzero(marks[at:at + len(own)])
            at += len(own)
            if len(repeated):
                out.append((anchor, run, int(repeated[0]), int(repeated[-1])))
        return out

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, runs, texts = None, [], []
        for batch in rows:
            found = []
            for key, run, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if key != anchor and runs:
                    found += compare(anchor, runs, texts)
                    runs, texts = [], []
                anchor = key
                runs.append(run)
                texts.append(text)
            yield _as_batch(found)
        if runs:
            yield _as_batch(compare(anchor, runs, texts))

    def _as_batch(found: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(4)],
                                          ["anchor", "run", "low", "high"])

    return (contents.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "run", "content")
            .mapInArrow(batches, "anchor long, run long, low long, high long"))


def _compare_by_prefix(contents: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many runs for one task: a row per suffix, counted by
    its prefix."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for anchor, run, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                hashes = prefix_hashes(gram_hashes(text), length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(hashes), anchor)), pa.array(np.full(len(hashes), run)),
                     pa.array(np.arange(len(hashes))), pa.array(hashes)], ["anchor", "run", "offset", "prefix"])

    prefixes = contents.select("anchor", "run", "content").mapInArrow(
        joined_batches(batches), "anchor long, run long, offset long, prefix long")
    repeated = prefixes.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix")
    return (prefixes.join(repeated, "prefix").groupBy("anchor", "run")
            .agg(F.min("offset").alias("low"), F.max("offset").alias("high")))


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``(row, start, end)``: overlapping spans of bytes that cover exactly the
    ``length``-byte strings of ``texts(row, content)`` that start at two or more places."""
    runs = _runs(texts, length)
    # written first, so that the join can split an anchor with very many runs
    shared = cut(runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("run").alias("low"),
                                            F.max("run").alias("high"))
                 .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")))
    runs = cut(runs.join(shared, "anchor"))
    distinct = cut(runs.where("mixed").groupBy("anchor", "run")
                   .agg(F.count("*").alias("n"), F.min("row").alias("row")))
    crowded = (distinct.groupBy("anchor").agg(F.count("*").alias("runs")).where(F.col("runs") > CROWDED)
               .select("anchor", F.lit(True).alias("crowded")))
    wanted = distinct.join(crowded, "anchor", "left").select(
        "row", "run", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    contents = cut(_contents(texts, wanted, length))
    partly = (_compare_in_tasks(contents.where("not crowded"), length)
              .union(_compare_by_prefix(contents.where("crowded"), length)))
    marks = (distinct.join(partly, ["anchor", "run"], "left")
             .select("anchor", "run", F.when(F.col("n") > 1, 0).otherwise(F.col("low")).alias("low"),
                     F.when(F.col("n") == 1, F.col("high")).alias("high")).where("low is not null"))
    # at most one row for every FREQUENT runs
    frequent = F.broadcast(distinct.where(F.col("n") > FREQUENT).select("anchor", "run"))
    mixed = runs.where("mixed")
    whole = (runs.where("not mixed").union(mixed.join(frequent, ["anchor", "run"], "left_semi").select(runs.columns))
             .select("row", "start", (F.col("start") + F.col("size")).alias("end")))
    parts = mixed.join(frequent, ["anchor", "run"], "left_anti").join(marks, ["anchor", "run"]).select(
        "row", (F.col("start") + F.col("low")).alias("start"),
        (F.col("start") + F.coalesce(F.col("high") + 1, F.col("size"))).alias("end"))
    return whole.union(parts).withColumn("end", F.col("end") + length - 1)


def merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Sorted, disjoint spans; touching ones become one."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def remove_repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, removed, kept)`` per row of ``docs(doc_id, text)``: the bytes
    left when every byte is removed that lies in a ``length``-byte string which also
    starts anywhere else in the corpus, in the same text or another.

    ``removed`` lists the spans cut out as ``(start, end)`` in bytes. Null text counts as
    empty. Copies of a text of at least ``length`` bytes lose everything, and so do
    repeated rows. Strings are compared by 64-bit hashes of their content."""
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be at least {2 * ANCHOR} bytes")
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "content"))
    # rows that repeat id and text share their spans
    spans = (repeated_spans(texts.select("row", "content"), length)
             .groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for doc_id, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                removed = merge_spans([(s["start"], s["end"]) for s in found or ()])
                edges = [0, *(x for span in removed for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append({"doc_id": doc_id, "n_bytes": len(text),
                            "removed": [{"start": a, "end": b} for a, b in removed], "kept": kept})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema({"doc_id": pa.int64(), "n_bytes": pa.int64(), "removed": pa.list_(
        pa.struct({"start": pa.int64(), "end": pa.int64()})), "kept": pa.binary()})
    return (texts.join(spans, "row", "left").select("doc_id", "content", "spans")
            .mapInArrow(batches, "doc_id long, n_bytes long, "
                                 "removed array<struct<start: long, end: long>>, kept binary"))
