"""SimHash fingerprints of documents: one 64-bit word per text."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.batches import small_batches

HASH_SEED = 42
_PIECE = 1 << 16


def simhash(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one UTF-8 text, unsigned: a bit is set when more than half of
    the word shingles' hashes have it set. A text of fewer words is one shingle; a text
    without words has fingerprint 0."""
    words = (text or b"").lower().split()  # bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle, len(words)))]
    grams = list(map(b" ".join, zip(*shifted)))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(grams), _PIECE):  # bounded memory for very long texts
        hashes = b"".join(map(xxhash.xxh64_digest, grams[at:at + _PIECE], repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(grams)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is a signed 64-bit integer."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = np.array([simhash(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    narrow = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return narrow.mapInArrow(batches, "doc_id long, fingerprint long")
