"""Exact duplicates by deterministic block naming, in DataFrame functions only.

Every normalised text is cut into blocks of a fixed size. The distinct blocks are sorted
and numbered, so that equal blocks, and only they, have equal names. Then adjacent names
are joined in pairs, the distinct pairs are sorted and numbered in turn, and so on until
every document is one name: its identity. Names come from comparing contents, so two
different texts never share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.components import cut

BLOCK_BYTES = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _number(keys: DataFrame, *order: str) -> DataFrame:
    """``keys`` with an integer name per row: its place in the sorted partition."""
    return keys.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _blocks(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_sha256, block_no, block)`` for every block of every text."""
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), WHITE_SPACE, " ")
    texts = docs.select(F.col("doc_id").cast("long"), text.cast("binary").alias("content"))
    last = F.greatest(F.ceil(F.length("content") / BLOCK_BYTES) - 1, F.lit(0)).cast("int")
    cuts = F.transform(F.sequence(F.lit(0), last),
                       lambda i: F.substring("content", i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    return texts.select("doc_id", F.unhex(F.sha2("content", 256)).alias("sha"),
                        F.posexplode(cuts).alias("block_no", "block"))


def _name_blocks(docs: DataFrame) -> DataFrame:
    """``(doc_id, sha, place, name)``. Contents are compared once, where the distinct
    blocks are numbered; the names travel back by the block's digest, which keeps the
    texts out of a second shuffle. A digest that stands for two blocks would end the job."""
    blocks = _blocks(docs).withColumn("digest", F.unhex(F.sha2("block", 256)))
    names = cut(_number(blocks.groupBy("digest", "block").agg(F.count("*").alias("n")), "block")
                .select("digest", "name"))
    if not names.groupBy("digest").count().where("count > 1").isEmpty():
        raise ValueError("two different blocks have one SHA-256 digest")
    return (blocks.select("doc_id", "sha", F.col("block_no").alias("place"), "digest")
            .join(names, "digest").select("doc_id", "sha", "place", "name"))


def _name_pairs(nodes: DataFrame) -> DataFrame:
    """One level up: names of adjacent pairs; a last name without a partner pairs with none."""
    pairs = (nodes.groupBy("doc_id", "sha", F.shiftright("place", 1).alias("place"))
             .agg(F.min(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("first"),
                  F.coalesce(F.min(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1))
                  .alias("second")))
    pairs = cut(pairs)
    names = cut(_number(pairs.select("first", "second").distinct(), "first", "second"))
    return pairs.join(names, ["first", "second"]).select("doc_id", "sha", "place", "name")


def document_identities(docs: DataFrame) -> DataFrame:
    """``(doc_id, sha, level, name)``: texts are equal exactly when level and name are."""
    nodes = cut(_name_blocks(docs).distinct())
    done, level = [], 0
    while True:
        # the documents that still have more than one name go on to the next level
        longer = nodes.where("place > 0").select("doc_id", "sha").distinct()
        if longer.isEmpty():
            done.append(nodes.select("doc_id", "sha", F.lit(level).alias("level"), "name"))
            break
        done.append(nodes.join(longer, ["doc_id", "sha"], "left_anti")
                    .select("doc_id", "sha", F.lit(level).alias("level"), "name"))
        nodes = cut(_name_pairs(nodes.join(longer, ["doc_id", "sha"], "left_semi")))
        level += 1
    identities = done[0]
    for part in done[1:]:
        identities = identities.union(part)
    return identities


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` per document of
    ``docs(doc_id, text)``. Of the documents with equal text, white space aside, the one
    with the smallest doc_id stays. Null text counts as empty. Rows that repeat both
    doc_id and text are one document; rows without doc_id are kept only where no other
    row has their text."""
    identities = document_identities(docs)
    groups = identities.groupBy("level", "name").agg(F.min("doc_id").alias("keep_id"),
                                                     F.count("*").alias("group_size"))
    return identities.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
