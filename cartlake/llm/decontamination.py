"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed hashes six words under a fixed mask and ignores the words between them. Seeds of
documents and benchmark items are joined, and around every hit the words of both sides
are compared one by one. Between them the two masks hit every stretch of thirteen words
in which up to two were replaced. An item that is shorter than that is hashed whole, and must
be in a document word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import small_batches

MASKS = ("###-#-##", "##-#--###")
WINDOW = 13
MAX_REPLACED = 2
PHRASE = 5  # items of fewer words are common phrases, and must be a document's whole text
#: words compared around a hit: a window on either side of the seed's first word
_BEFORE, _AFTER = WINDOW - 6, WINDOW + 3
_FILTER_LOG2 = 22
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _words(texts: DataFrame) -> DataFrame:
    """``(id, words)``: a 64-bit hash of every lower-case word, punctuation aside."""
    split = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return texts.select("id", F.transform(split, lambda w: F.xxhash64(w)).alias("words"))


def _seeds(words: DataFrame, padding: int, short: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """``(id, place, seed, size, around)`` of every seed of ``words(id, words)``: the items'
    own, or those of documents that ``wanted`` may hold. ``short`` lists the numbers of words
    of short items; ``size`` is that number where a seed covers such an item, else 0.
    ``around`` has the words about the seed as 32-bit hashes; ``padding`` stands for
    places outside the text and must differ between the two sides of a comparison."""
    masks = [(mask, 0) for mask in MASKS] + [("#" * size, size) for size in short]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            ids, column = batch.column(0), batch.column(1)
            ends = np.asarray(column.offsets)[1:] - column.offsets[0].as_py()
            words = np.asarray(column.flatten()).view(np.uint64)
            text_of = np.searchsorted(ends, np.arange(len(words)), side="right")
            begins = np.concatenate(([0], ends[:-1]))
            hashes = (words >> np.uint64(32)).astype("<u4")
            for number, (mask, size) in enumerate(masks):
                count = len(words) - len(mask) + 1
                if count <= 0:
                    continue
                seeds = np.full(count, number + 1, np.uint64)
                for place in (i for i, mark in enumerate(mask) if mark == "#"):
                    seeds = (seeds ^ words[place:place + count]) * _ODD
                    seeds ^= seeds >> np.uint64(31)
                hit = text_of[:count] == text_of[len(mask) - 1:]
                if size and (wanted is None or size < PHRASE):
                    hit &= (ends - begins)[text_of[:count]] == size
                if wanted is not None:
                    hit &= wanted[(seeds >> np.uint64(64 - _FILTER_LOG2)).astype(np.int64)]
                at = np.flatnonzero(hit)
                if len(at):
                    owner = text_of[at]
                    near = at[:, None] + np.arange(-_BEFORE, _AFTER)
                    inside = (near >= begins[owner][:, None]) & (near < ends[owner][:, None])
                    around = np.where(inside, hashes[np.clip(near, 0, len(hashes) - 1)], np.uint32(padding))
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(owner)), pa.array(at - begins[owner]), pa.array(seeds[at].view(np.int64)),
                         pa.array(np.full(len(at), size, np.int32)), pa.array([x.tobytes() for x in around.astype("<u4")], pa.binary())],
                        ["id", "place", "seed", "size", "around"])

    return small_batches(words).mapInArrow(batches, "id long, place long, seed long, size int, around binary")


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A table of the leading bits of all seeds. Its size is fixed, whatever the
    benchmark's, so it can go to every task; it only spares seeds that cannot join."""
    leading = F.shiftrightunsigned("seed", 64 - _FILTER_LOG2)
    words = (seeds.groupBy(F.shiftright(leading, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - _FILTER_LOG2}) & 63 as int))"))
                  .alias("bits")).toPandas())
    table = np.zeros(1 << (_FILTER_LOG2 - 6), np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def _verify(hits: DataFrame) -> DataFrame:
    """The hits about which a whole window agrees but for ``MAX_REPLACED`` words, or all words
    of a short item."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            if batch.num_rows:
                ours, theirs = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u4")
                                .reshape(batch.num_rows, -1) for i in (3, 4))
                same, size = ours == theirs, batch.column(5).to_numpy()
                equal = np.lib.stride_tricks.sliding_window_view(same, WINDOW, axis=1).sum(axis=2)
                whole = same[:, _BEFORE:].cumprod(axis=1).sum(axis=1) >= size
                good = (equal.max(axis=1) >= WINDOW - MAX_REPLACED) | ((size > 0) & whole)
                yield batch.select([0, 1, 2]).filter(pa.array(good))

    return hits.mapInArrow(batches, "id long, item_id long, place long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, last_word, n_hits)`` per document of
    ``docs(doc_id, text)`` and item of ``benchmark(item_id, text)`` that share a stretch
    of 13 words with at most two of them replaced; case and punctuation don't count. A shorter
    item is shared where a document holds all its words in a row, or, under ``PHRASE`` words,
    where it is the document's whole text.

    ``first_word`` and ``last_word`` are where in the document the verified seeds start.
    Null and empty texts share nothing. Repeated rows count as one document or
    item; copies with ids of their own are reported each."""
    texts = _words(benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string")))
    short = [r[0] for r in texts.select(F.size("words").alias("size")).where(f"size between 1 and {WINDOW - 1}")
             .distinct().orderBy("size").collect()]
    items = _seeds(texts, 1, short)
    wanted = _seed_filter(items)
    found = _seeds(_words(docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string"))), 2, short, wanted)
    theirs = items.select(F.col("id").alias("item_id"), "seed", F.col("around").alias("their_around"))
    hits = found.join(theirs, "seed")
    # column order is what _verify reads by position
    return (_verify(hits.select("id", "item_id", "place", "around", "their_around", "size"))
            .groupBy(F.col("id").alias("doc_id"), "item_id")
            .agg(F.min("place").alias("first_word"), F.max("place").alias("last_word"),
                 F.count_distinct("place").alias("n_hits")))
