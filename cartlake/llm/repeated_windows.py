"""Removal of word windows that an earlier document already has, by super-k-mer partitioning.

A window is ``length`` consecutive words. Its minimiser is the least hash among the grams of
``GRAM`` words in it, so equal windows have equal minimisers wherever they stand, and
neighbouring windows mostly share theirs. Such neighbours form one run:

1. Minimisers are counted in a table of hashed cells. A run that is alone in its cell cannot
   repeat, and leaves at once.
2. Every other run travels to its minimiser's bucket as one packed string, eight bytes for
   each of its windows. Equal runs of a batch travel as one.
3. A bucket's windows are sorted, and each learns the first document that has it.
4. A document loses the windows that an earlier document has.

Where a cell has too many runs for one bucket, each of its windows is a run by itself with
its own bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import joined_batches, small_batches
from cartlake.llm.components import cut
from cartlake.llm.frequent_cells import CELLS, cells_of, check_cells, frequent_cells, is_frequent
from cartlake.llm.words import mix, text_slices, word_hashes

GRAM = 4
CROWDED = 50_000  # runs of one cell that share a bucket at most
_PIECE = 1 << 20  # windows of a text handled at once
_SORTED = 200_000  # runs that a task sorts together, if no bucket has more


def window_runs(words: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Per piece of a text's word hashes: a hash of every window; start, number of windows
    and minimiser of each run of windows that share their minimiser."""
    width = length - GRAM + 1
    for at in range(0, len(words) - length + 1, _PIECE):
        piece = words[at:at + _PIECE + length - 1]
        grams = piece[:len(piece) - GRAM + 1]
        for i in range(1, GRAM):
            grams = mix(grams, piece[i:len(piece) - GRAM + 1 + i])
        count = len(grams) - width + 1
        windows = grams[:count]
        for i in [*range(GRAM, length - GRAM, GRAM), length - GRAM]:
            windows = mix(windows, grams[i:i + count])
        least = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1)
        least += np.arange(count)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(least)) + 1))
        yield windows, starts + at, np.diff(starts, append=count), grams[least[starts]]


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start``, ``start + 1`` and so on of every run, ``size`` places each."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _names(windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of every run from the hashes of its windows, which follow each other."""
    starts = np.cumsum(sizes) - sizes
    place = (np.arange(len(windows)) - np.repeat(starts, sizes)).astype(np.uint64)
    return np.add.reduceat(mix(windows, place), starts) if len(windows) else np.empty(0, np.uint64)


def _cells(texts: DataFrame, length: int, cells: int) -> list[np.ndarray]:
    """Bitmaps of the minimisers' cells that have more than one run, and of those that have
    too many for a bucket."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [cells_of(run[3], cells) for text in batch.column(0)
                     for run in window_runs(word_hashes(text.as_py()), length)]
            if found:
                own, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(counts.astype(np.int64))], ["cell", "n"])

    return frequent_cells(texts.select("content").mapInArrow(batches, "cell long, n long"), [2, CROWDED], cells)


def _shared_runs(text: bytes, length: int, repeated: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows and bucket of every run of a text that may repeat, and the
    hashes of all their windows."""
    found = []
    for windows, starts, sizes, minimisers in window_runs(word_hashes(text), length):
        first = starts[0]
        split = is_frequent(minimisers, crowded)
        whole = is_frequent(minimisers, repeated) & ~split
        single = _places(starts[split], sizes[split])
        starts = np.concatenate([starts[whole], single])
        sizes = np.concatenate([sizes[whole], np.ones(len(single), np.int64)])
        buckets = np.concatenate([minimisers[whole], windows[single - first]])
        found.append((starts, sizes, buckets, windows[_places(starts - first, sizes)]))
    return tuple(map(np.concatenate, zip(*found))) if found else ()


def _first_documents(texts: DataFrame, length: int, bitmaps) -> DataFrame:
    """``(bucket, name, firsts)`` of the runs with a window that several documents have: the
    first document of each of their windows, or one entry if it is the same for all."""

    def runs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [(doc_id, own) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                     if (own := _shared_runs(text.as_py(), length, *bitmaps.value))]
            if not found:
                continue
            _, sizes, buckets, windows = map(np.concatenate, zip(*(own for _, own in found)))
            docs = np.repeat(np.array([doc_id for doc_id, _ in found], np.int64), [len(own[0]) for _, own in found])
            _, kept, same = np.unique(mix(buckets, _names(windows, sizes)), return_index=True, return_inverse=True)
            first, last = docs[kept], docs[kept]
            np.minimum.at(first, same, docs)
            np.maximum.at(last, same, docs)
            data = windows[_places((np.cumsum(sizes) - sizes)[kept], sizes[kept])]
            ends = np.append(0, np.cumsum(sizes[kept]) * 8).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([pa.array(buckets[kept].view(np.int64)), packed, pa.array(first), pa.array(last)],
                                             ["bucket", "packed", "first", "last"])

    def sort(runs: pa.Table) -> pa.RecordBatch:
        bucket, first, last = (runs[name].to_numpy() for name in ("bucket", "first", "last"))
        packed = runs["packed"].to_pylist()
        sizes = np.array([len(run) // 8 for run in packed])
        starts = np.cumsum(sizes) - sizes
        windows = np.frombuffer(b"".join(packed), np.uint64)
        buckets = np.repeat(bucket, sizes)
        order = np.lexsort((windows, buckets))
        new = np.flatnonzero(np.append(True, (np.diff(windows[order]) != 0) | (np.diff(buckets[order]) != 0)))
        least = np.minimum.reduceat(np.repeat(first, sizes)[order], new)
        firsts = np.empty(len(windows), np.int64)
        firsts[order] = np.repeat(least, np.diff(new, append=len(windows)))
        low, high = np.minimum.reduceat(firsts, starts), np.maximum.reduceat(firsts, starts)
        names = _names(windows, sizes)
        found = np.flatnonzero(low < last)
        # a run from several batches is named once
        found = found[np.unique(mix(bucket[found].view(np.uint64), names[found]), return_index=True)[1]]
        taken = np.where(low == high, 1, sizes)[found]
        lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(taken)).astype(np.int32), firsts[_places(starts[found], taken)])
        return pa.RecordBatch.from_arrays([pa.array(bucket[found]), pa.array(names[found].view(np.int64)), lists],
                                          ["bucket", "name", "firsts"])

    def buckets(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in rows:
            held.append(batch)
            count += len(batch)
            if count > _SORTED:
                table = pa.Table.from_batches(held)
                bucket = table["bucket"].to_numpy()
                whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
                if whole:
                    yield sort(table[:whole])
                held, count = table[whole:].to_batches(), count - whole
        if count:
            yield sort(pa.Table.from_batches(held))

    return (texts.select("doc_id", "content").mapInArrow(runs, "bucket long, packed binary, first long, last long")
            .repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(buckets, "bucket long, name long, firsts array<long>"))


def _named_runs(texts: DataFrame, length: int, bitmaps) -> DataFrame:
    """Where every run that may repeat stands."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for doc_id, digest, text in zip(*(batch.column(i) for i in range(3))):
                if own := _shared_runs(text.as_py(), length, *bitmaps.value):
                    starts, sizes, buckets, windows = own
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(doc_id, len(starts)), pa.repeat(digest, len(starts)), pa.array(starts),
                         pa.array(sizes.astype(np.int32)), pa.array(buckets.view(np.int64)),
                         pa.array(_names(windows, sizes).view(np.int64))], ["doc_id", "digest", "start", "size", "bucket", "name"])

    return texts.mapInArrow(joined_batches(batches), "doc_id long, digest int, start long, size int, bucket long, name long")


def repeated_windows(texts: DataFrame, length: int, cells: int) -> DataFrame:
    """``(doc_id, digest, windows)``: where the windows start that a document with a smaller
    id also has, per text of ``texts(doc_id, digest, content)`` that has any."""
    named = texts.where("doc_id is not null")
    bitmaps = texts.sparkSession.sparkContext.broadcast(_cells(named, length, cells))
    firsts = cut(_first_documents(named, length, bitmaps))
    every = F.sequence(F.col("start"), F.col("start") + F.col("size") - 1)
    earlier = F.filter(every, lambda at: F.get("firsts", (at - F.col("start")).cast("int")) < F.col("doc_id"))
    found = F.when(F.size("firsts") == F.col("size"), earlier).when(F.get("firsts", F.lit(0)) < F.col("doc_id"), every)
    return (_named_runs(named, length, bitmaps).join(firsts, ["bucket", "name"])
            .withColumn("found", found).where(F.size("found") > 0)
            .groupBy("doc_id", "digest").agg(F.flatten(F.collect_list("found")).alias("windows")))


def remove_repeated_windows(docs: DataFrame, length: int = 13, cells: int = 2 * CELLS) -> DataFrame:
    """``(doc_id, n_words, removed, kept)`` per row of ``docs(doc_id, text)``: the words left
    when every word is removed that lies in a window of ``length`` words which a document
    with a smaller id also has. Of several copies of a passage the first one stays.

    Words are what ASCII white space separates, compared exactly. ``removed`` lists the runs
    of removed words as ``(start, end)``; ``kept`` joins the other words by one space. Null
    text has no words. Rows with the same id don't take words from each other, and rows
    without an id neither take nor lose any. Windows are compared by 64-bit hashes within
    their bucket.

    ``cells`` is the size of the table of minimisers, which every task gets as a bitmap of an
    eighth as many bytes. It changes no result; a larger corpus shuffles less with more."""
    check_cells(cells)
    if length <= GRAM:
        raise ValueError(f"length must be more than {GRAM} words")
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), content.alias("content"))
    texts = texts.withColumn("digest", F.hash("content")).select("doc_id", "digest", "content")

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for doc_id, text, windows in zip(*(batch.column(i) for i in range(3))):
                parts = [part.split() for part in text_slices(text.as_py())]
                n_words = sum(map(len, parts))
                edges = np.zeros(n_words + 1, np.int64)
                if windows.is_valid:
                    starts = windows.values.to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                kept, at = [], 0
                for part in parts:
                    kept += [part[i] for i in np.flatnonzero(~gone[at:at + len(part)]).tolist()]
                    at += len(part)
                out.append({"doc_id": doc_id.as_py(), "n_words": n_words, "kept": b" ".join(kept).decode(),
                            "removed": [{"start": a, "end": b} for a, b in zip(turns[::2], turns[1::2])]})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "removed": pa.list_(
        pa.struct({"start": pa.int64(), "end": pa.int64()})), "kept": pa.string()})
    return (texts.join(repeated_windows(texts, length, cells), ["doc_id", "digest"], "left")
            .select("doc_id", "content", "windows")
            .mapInArrow(batches, "doc_id long, n_words long, "
                                 "removed array<struct<start: long, end: long>>, kept string"))
