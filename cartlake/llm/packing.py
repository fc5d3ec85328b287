"""Packing of tokenised documents into training sequences: first-fit decreasing with a
tournament tree over the free space of the open sequences.

Documents are dealt at random into groups, and each group is packed on its own, so the
work spreads over the cluster and no group sees more than its share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import small_batches
from cartlake.llm.tokens import encoder, forget_words, vocabulary_json

END_OF_TEXT = 0


class FreeSpace:
    """A tournament tree: each inner node holds the larger free space of its two children,
    so the first sequence with room for a piece is found by one walk from the root."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(bins - 1, 0).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """The first bin with room for ``size``, which it takes."""
        free, node = self.free, 1
        while node < self.leaves:
            node = 2 * node if free[2 * node] >= size else 2 * node + 1
        free[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found


def pack(sizes: list[int], length: int) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(item, start, size)``. Items are placed whole by first-fit
    decreasing. Then the emptiest sequences are cut up to fill the gaps of the others, and
    what is left at the end becomes sequences whose sizes are powers of two, which need no
    padding."""
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    tree = FreeSpace(len(sizes), length)
    bins: list[list[tuple[int, int, int]]] = []
    for item in order:
        place = tree.place(sizes[item])
        if place == len(bins):
            bins.append([])
        bins[place].append((item, 0, sizes[item]))
    full = [b for b in bins if sum(x[2] for x in b) == length]
    gaps = sorted((b for b in bins if sum(x[2] for x in b) < length), key=lambda b: -sum(x[2] for x in b))
    while len(gaps) > 1:
        target = gaps.pop(0)
        room = length - sum(x[2] for x in target)
        while room and gaps:
            item, start, size = gaps[-1].pop()
            taken = min(room, size)
            target.append((item, start, taken))
            room -= taken
            if taken < size:
                gaps[-1].append((item, start + taken, size - taken))
            elif not gaps[-1]:
                gaps.pop()
        (full if not room else gaps).append(target)
    for rest in gaps:
        left = sum(x[2] for x in rest)
        while left:
            room = 1 << (left.bit_length() - 1)
            left -= room
            sequence = []
            while room:
                item, start, size = rest.pop(0)
                taken = min(room, size)
                sequence.append((item, start, taken))
                room -= taken
                if taken < size:
                    rest.insert(0, (item, start + taken, size - taken))
            full.append(sequence)
    return full


def _pieces(docs: DataFrame, length: int, groups: int, vocabulary: str) -> DataFrame:
    """Every document's ids, cut into pieces of ``length``; the last may be shorter."""
    step = 2 * length

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        end = np.array([END_OF_TEXT], "<u2").tobytes()
        for batch in rows:
            found = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = _narrow(encode(text.as_py())) + end
                found += [(doc_id, at // 2, len(ids) // 2, ids[at:at + step]) for at in range(0, len(ids), step)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], kind) for i, kind in
                 enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "doc_tokens", "ids"])
        forget_words()

    pieces = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, start long, doc_tokens long, ids binary")
    return pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))


def _narrow(ids: bytes) -> bytes:
    """Two bytes an id on the way to its group; every vocabulary here is below 65,536."""
    return np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def pack_documents(docs: DataFrame, length: int = 1024, group_chars: int = 16_000_000,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)`` per piece of
    ``docs(doc_id, text)``: where each run of a document's ids lies in the sequences.

    A document is the ids of its text and one end-of-text id; null and empty texts are
    that id alone. Each id lies in exactly one piece, ``ids`` holds them as little-endian
    32-bit integers, and sequences are filled from offset 0 without gaps. Full sequences
    have ``length`` ids; the few others hold a power of two. ``group_chars`` sets how much
    text is packed together. Repeated rows are packed as often as they occur."""
    chars = docs.agg(F.sum(F.length(F.col("text").cast("string")))).first()[0] or 0
    groups = max(1, -(-chars // group_chars))
    pieces = _pieces(docs, length, groups, vocabulary_json(tokenizer_dir))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids"], ignore_index=True)
        ids = rows["ids"].tolist()
        out = [(item, start, size, number, offset)
               for number, sequence in enumerate(pack([len(x) // 2 for x in ids], length))
               for (item, start, size), offset in zip(
                   sequence, np.cumsum([0] + [x[2] for x in sequence]).tolist())]
        item, start, size, number, offset = (np.array(x, np.int64) for x in zip(*out))
        return pd.DataFrame({
            "doc_id": rows["doc_id"].array[item], "start": rows["start"].array[item] + start, "length": size,
            "ids": [np.frombuffer(ids[i], "<u2", n, 2 * s).astype("<u4").tobytes() for i, s, n, *_ in out],
            "doc_tokens": rows["doc_tokens"].array[item],
            "sequence_id": number * groups + int(key[0]), "offset": offset})

    return pieces.groupBy("group").applyInPandas(
        pack_group, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                    "sequence_id long, offset long")
