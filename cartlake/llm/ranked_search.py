"""Ranked lexical search over a corpus, by the Best Position Algorithm.

A document's score for a query is a sum over the query's terms, so it can be searched
through one list per term that is sorted by impact, the term's share of a document's score:

* All lists are read from the top, side by side. Each new document is scored at once by
  direct accesses to the other lists, which also tell its place in them.
* A list's best position is the first place that has not been seen yet, by reading or by
  direct access. No unseen document can have more than the impacts at the best positions
  together.
* Reading stops once the k-th best score is strictly above that sum; an equal score could
  still win by its smaller id.

The corpus is searched in blocks of documents, each with its own lists. A task carries its
k best documents per query from block to block, and Spark merges what the tasks return.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.batches import small_batches
from cartlake.llm.components import cut
from cartlake.llm.words import text_slices

QUERY_TERMS = 200_000  # terms of the queries searched together, about
BLOCK_TERMS = 4_000_000  # list entries of the documents searched together
_NO_ID = np.iinfo(np.int64).max
# ASCII letters in lower case, digits and all bytes of other characters make terms
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in order, in several lists."""
    for part in text_slices((text or b"").translate(_TERM_BYTES)):
        yield part.split()


@dataclass
class ImpactList:
    """Documents that hold one term: by falling impact, and by number for direct access."""

    docs: np.ndarray
    impacts: np.ndarray
    by_doc: np.ndarray  # places in the list, in order of document numbers
    sorted_docs: np.ndarray

    @classmethod
    def of(cls, docs: np.ndarray, impacts: np.ndarray) -> ImpactList:
        order = np.argsort(-impacts, kind="stable")
        docs, impacts = docs[order], impacts[order]
        by_doc = np.argsort(docs)
        return cls(docs, impacts, by_doc, docs[by_doc])

    def places(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``docs`` are in the list, and their places in it."""
        at = np.minimum(np.searchsorted(self.sorted_docs, docs), len(self.docs) - 1)
        held = self.sorted_docs[at] == docs
        return held, self.by_doc[at[held]]


def best_documents(lists: list[ImpactList], ids: np.ndarray, k: int, scores: np.ndarray,
                   found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores above 0 and their ids, equal scores by ascending id, out of
    the documents in ``lists`` and the earlier ``scores`` of ``found``."""
    scored = np.zeros(len(ids), bool)
    seen = [np.zeros(len(x.docs) + 1, bool) for x in lists]
    best = [0] * len(lists)
    depth, step = 0, 2 * k
    while True:
        threshold = sum(int(x.impacts[at]) for x, at in zip(lists, best) if at < len(x.docs))
        if threshold == 0 or (len(scores) == k and scores[-1] > threshold):
            return scores, found
        fresh = np.unique(np.concatenate([x.docs[depth:depth + step] for x in lists]))
        fresh = fresh[~scored[fresh]]
        scored[fresh] = True
        sums = np.zeros(len(fresh), np.int64)
        for number, (x, marks) in enumerate(zip(lists, seen)):
            held, places = x.places(fresh)
            sums[held] += x.impacts[places]
            marks[places] = True
            # the entry behind the end is never seen, so the search always ends there
            best[number] += int(np.argmin(marks[best[number]:]))
        scores = np.concatenate([scores, sums[sums > 0]])
        found = np.concatenate([found, ids[fresh[sums > 0]]])
        order = np.lexsort((found, -scores))[:k]
        scores, found = scores[order], found[order]
        depth, step = depth + step, 2 * step


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms and how often it holds each term of ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number_of = shared.value.get
        for batch in rows:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                length, numbers = 0, []
                for part in terms_of(text.as_py()):
                    length += len(part)
                    numbers += [n for n in map(number_of, part) if n is not None]
                held, times = np.unique(np.array(numbers, np.int32), return_counts=True)
                lengths.append(length)
                terms.append(held)
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(batches, "doc_id long, length long, terms array<int>, counts array<long>")


def _search(docs: DataFrame, queries: list[tuple[int | None, list[str]]], k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: candidates that hold the ``k`` best of every query."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t.encode() for _, terms in queries for t in terms}))}
    vectors = cut(_vectors(docs, vocabulary))
    n_docs, n_terms, entries = vectors.where("length > 0").agg(
        F.count("*"), F.sum("length"), F.sum(F.size("terms") + 1)).first()
    blocks = max(spark.sparkContext.defaultParallelism, (entries or 0) // BLOCK_TERMS)
    holders = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1)))
                        for i in range(len(vocabulary))], np.int64)
    wanted = [(item, [vocabulary[t.encode()] for t in terms]) for item, terms in queries]
    shared = spark.sparkContext.broadcast((weights, wanted))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, wanted = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in wanted]
        held, size = [], 0

        def search() -> None:
            ids, lengths = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in range(2))
            terms = np.concatenate([b.column(2).flatten().to_numpy() for b in held])
            counts = np.concatenate([b.column(3).flatten().to_numpy() for b in held])
            sizes = np.concatenate([b.column(2).value_lengths().to_numpy() for b in held])
            owners = np.repeat(np.arange(len(ids)), sizes)
            spread = 50 + 50 * lengths[owners] * n_docs // n_terms
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * spread))
            order = np.argsort(terms, kind="stable")
            edges = np.searchsorted(terms[order], np.arange(len(weights) + 1))
            lists = {}
            for number, (item, own) in enumerate(wanted):
                for t in own:
                    if t not in lists and edges[t] < edges[t + 1]:
                        part = order[edges[t]:edges[t + 1]]
                        lists[t] = ImpactList.of(owners[part], impacts[part])
                best[number] = best_documents([lists[t] for t in own if t in lists], ids, k, *best[number])

        for batch in rows:
            held.append(batch)
            size += len(batch) + len(batch.column(2).flatten())
            if size >= BLOCK_TERMS:
                search()
                held, size = [], 0
        if held:
            search()
        for (item, _), (scores, ids) in zip(wanted, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    return (vectors.where("length > 0").coalesce(blocks).withColumn("doc_id", F.coalesce("doc_id", F.lit(int(_NO_ID))))
            .mapInArrow(batches, "item_id long, doc_id long, score long"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each of ``items(item_id, text)`` the ``k``
    highest-scoring rows of ``docs(doc_id, text)`` with a score above 0, best first, equal
    scores by ascending doc_id.

    Terms are runs of ASCII letters, ASCII digits and non-ASCII characters; only A-Z are
    lower-cased. A term weighs floor(1000 ln((2N + 2) / (2 df + 1))) with N documents that
    have terms, df of them with this one. A document that holds it tf times adds the weight
    times 10^9 tf div (1000 tf + 20 m), where m is 50 plus 50 times the document's length
    over the mean length, rounded down. All sums are 64-bit integers.

    Null text has no terms. Items without terms and tables without documents give no rows.
    Rows that share an item_id are one item with the terms of all. Repeated documents are
    ranked one by one; those without an id come last among equal scores. Queries are
    searched in groups of about ``QUERY_TERMS`` terms, each over all documents."""
    texts = small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"),
                                       F.col("text").cast("string").cast("binary").alias("text"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in terms_of(text.as_py()):
                    terms = [t.decode() for t in set(part)]
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(terms), pa.int64()), pa.array(terms, pa.string())],
                                                     ["item_id", "term"])

    terms = cut(items.select(F.col("item_id").cast("long").alias("item_id"),
                             F.col("text").cast("string").cast("binary").alias("text"))
                .mapInArrow(batches, "item_id long, term string").distinct())
    groups = -(-terms.count() // QUERY_TERMS)
    found = None
    for group in range(groups):
        queries = (terms.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group)
                   .groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms")).collect())
        if queries:
            part = _search(texts, [(q["item_id"], q["terms"]) for q in queries], k)
            found = part if found is None else found.union(part)
    if found is None:
        found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(int(_NO_ID))).alias("doc_id"), "score")
