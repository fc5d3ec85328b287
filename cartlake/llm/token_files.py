"""Token files with random access, in directly addressable codes.

An id is cut into chunks of eight bits, the lowest first. Level 0 holds the first chunk of
every id, level 1 the second chunk of those that need one, and so on. A bitmap beside each
level marks the ids that continue, and a rank directory counts its ones up to every
``RANK_BITS``-th bit, so any id is read with one look per level and no decoding of others.

The files are Parquet rows of about ``SHARD_TOKENS`` ids, written and read by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlake.llm.batches import small_batches
from cartlake.llm.tokens import encoder, forget_words, vocabulary_json

END_OF_DOCUMENT = 2
SHARD_TOKENS = 1 << 20
RANK_BITS = 512
_LEVEL = pa.struct({"chunks": pa.binary(), "more": pa.binary(), "ranks": pa.binary()})
_SHARD = pa.schema({"part": pa.int32(), "shard": pa.int32(), "n_tokens": pa.int64(),
                    "doc_ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "levels": pa.list_(_LEVEL)})
_SHARD_DDL = ("part int, shard int, n_tokens long, doc_ids array<long>, lengths array<long>, "
              "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a sequence of unsigned ids."""
    levels = []
    while len(ids) or not levels:
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (RANK_BITS // 8), np.uint8)])
        ones = np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(axis=1, dtype="<u4")
        ranks = np.concatenate(([0], np.cumsum(ones)[:-1])) if len(ones) else ones
        levels.append({"chunks": (ids & 255).astype(np.uint8).tobytes(), "more": bits.tobytes(),
                       "ranks": ranks.astype("<u4").tobytes()})
        ids = ids[more] >> 8
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a shard."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little")
        chunks[more.astype(bool)] |= ids << np.uint32(8)
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """One id of a shard, without decoding the others."""
    token = 0
    for number, level in enumerate(levels):
        token |= level["chunks"][place] << (8 * number)
        if not level["more"][place // 8] >> (place % 8) & 1:
            break
        block = place // RANK_BITS
        before = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little")
        rest = int.from_bytes(level["more"][block * RANK_BITS // 8:place // 8 + 1], "little")
        place = before + (rest & ((1 << (place % RANK_BITS)) - 1)).bit_count()
    return token


def write_token_files(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Write the ids of ``docs(doc_id, text)`` to the new folder ``path``, documents in
    ascending order of doc_id and each followed by an end id. Null and empty texts are
    that id alone; rows without doc_id come first, repeated rows one after another."""
    vocabulary = vocabulary_json(tokenizer_dir)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        part, shard = TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def flush() -> pa.RecordBatch:
            levels = encode_levels(np.frombuffer(b"".join(texts), "<u4"))
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": shard, "n_tokens": size, "doc_ids": doc_ids,
                "lengths": [len(x) // 4 for x in texts], "levels": levels}], _SHARD)

        for batch in rows:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append(encode(text.as_py()) + end)
                doc_ids.append(doc_id)
                size += len(texts[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield flush()
                    doc_ids, texts, size, shard = [], [], 0, shard + 1
        if texts:
            yield flush()
        forget_words()

    narrow = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    (narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(batches, _SHARD_DDL).write.parquet(path))


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``(part, shard, shard_start, n_tokens)``: the ids before each shard. Sums run within
    the parts first, so that one task only ever sees a row per part."""
    shards = spark.read.parquet(path).select("part", "shard", "n_tokens")
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    parts = parts.select("part", before.alias("part_start"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    return (shards.withColumn("within", within).join(parts, "part")
            .select("part", "shard", (F.col("part_start") + F.col("within")).alias("shard_start"), "n_tokens"))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(part, shard, at, doc_id, n_tokens, ids)`` per document in the files of ``path``:
    ``at`` is its place in the shard, ``ids`` are little-endian 32-bit integers."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for shard in range(batch.num_rows):
                row = {name: batch.column(name)[shard].as_py() for name in batch.schema.names}
                ids = decode_levels(row["levels"]).astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), row["part"], np.int32)), pa.array(np.full(len(ends), row["shard"], np.int32)),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["lengths"], pa.int64()),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["part", "shard", "doc_id", "at", "n_tokens", "ids"])

    return spark.read.parquet(path).select("part", "shard", "doc_ids", "lengths", "levels").mapInArrow(
        batches, "part int, shard int, doc_id long, at long, n_tokens long, ids binary")


def add_starts(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """``documents`` from :func:`read_shards` with ``start``, the number of ids before each
    document, in place of its shard. Reduce the ids first where only a digest is wanted:
    the starts may have to be joined by a shuffle."""
    return (documents.join(shard_starts(spark, path).drop("n_tokens"), ["part", "shard"])
            .withColumn("start", F.col("shard_start") + F.col("at")).drop("part", "shard", "shard_start", "at"))


def read_tokens(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """``(place, token)`` for every row of ``places(place)`` that lies within the files."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for wanted, start, levels in zip(*(batch.column(i).to_pylist() for i in range(3))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted, pa.int64()), pa.array([token_at(levels, x - start) for x in wanted], pa.int64())],
                    ["place", "token"])

    starts = shard_starts(spark, path)
    inside = (F.col("place") >= F.col("shard_start")) & (F.col("place") < F.col("shard_start") + F.col("n_tokens"))
    blocks = F.sequence(F.shiftright("shard_start", 20), F.shiftright(F.col("shard_start") + F.col("n_tokens") - 1, 20))
    by_block = starts.withColumn("block", F.explode(blocks))
    wanted = (places.select(F.col("place").cast("long")).withColumn("block", F.shiftright("place", 20))
              .join(by_block, "block").where(inside)
              .groupBy("part", "shard", "shard_start").agg(F.collect_list("place").alias("places")))
    files = spark.read.parquet(path).select("part", "shard", "levels")
    return (files.join(wanted, ["part", "shard"]).select("places", "shard_start", "levels")
            .mapInArrow(batches, "place long, token long"))
