"""Near-duplicate documents by SimHash, found through an inverted index over the
fingerprints' bytes.

A fingerprint is eight (position, byte) postings. Two fingerprints that differ in at most
four bits differ in at most four bytes, so they share at least four postings. The index
therefore files every distinct fingerprint under each choice of four of its postings; a
pair that meets there is tallied over all eight positions, kept if it reaches the
guaranteed count, and verified by its bit distance.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.components import components, cut
from cartlake.llm.fingerprints import fingerprints

BYTES = 8


def _byte(word: Column, position: int) -> Column:
    return F.shiftrightunsigned(word, 8 * position).bitwiseAND(F.lit(255))


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose fingerprints differ in at most ``max_bits`` bits,
    each once. ``prints(node, fingerprint)`` holds distinct fingerprints."""
    matches = BYTES - max_bits
    if not 1 <= matches < BYTES:
        raise ValueError("max_bits must leave one to seven of the eight bytes untouched")
    choices = list(combinations(range(BYTES), matches))
    keys = []
    for number, chosen in enumerate(choices):
        key = F.lit(number).cast("long")
        for position in chosen:
            key = F.shiftleft(key, 8).bitwiseOR(_byte(F.col("fingerprint"), position))
        keys.append(key)
    index = prints.select("node", "fingerprint", F.posexplode(F.array(*keys)).alias("choice", "key"))
    left, right = index.alias("l"), index.alias("r")
    differing = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    same = [(_byte(differing, p) == 0).cast("int") for p in range(BYTES)]
    tally = sum(same[1:], same[0])
    # a pair meets under several choices: count it under that of its first shared positions
    before = F.lit(0)
    first = F.lit(0)
    for position in range(BYTES):
        first = first + F.when((same[position] == 1) & (before < matches), 1 << position).otherwise(0)
        before = before + same[position]
    masks = F.array(*[F.lit(sum(1 << p for p in chosen)) for chosen in choices])
    return (left.join(right, (F.col("l.key") == F.col("r.key")) & (F.col("l.node") < F.col("r.node"))
                      & (tally >= matches) & (F.bit_count(differing) <= max_bits)
                      & (F.get(masks, F.col("l.choice")) == first))
            .select(F.col("l.node").alias("a"), F.col("r.node").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs(doc_id, text)``;
    component_id is the smallest doc_id reachable over links of ``max_bits`` or fewer
    differing bits, itself included.

    Documents with one fingerprint are one node of the link graph, so copies cost nothing
    beyond their own row. Null and empty texts have fingerprint 0 and are linked like any
    other. Repeated rows are returned as often as they occur; rows without doc_id get the
    component of their fingerprint."""
    prints = cut(fingerprints(docs, shingle))
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    nodes = cut(nodes)
    roots = components(link_fingerprints(nodes.where("node is not null"), max_bits))
    labels = (nodes.join(roots, "node", "left")
              .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")
