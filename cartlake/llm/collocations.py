"""Phrases whose words occur together more often than apart, from a weighted de Bruijn graph.

The graph's nodes are word sequences; an edge leads from a phrase of ``LONGEST`` words to the
overlapping one that starts a word later, and weighs as many occurrences as the corpus has.
Every place in a text gives only the longest phrase that starts there, so the corpus is
counted once:

* An inner node's count is the flow out of it: the weights of its edges, plus the times a
  piece of text ends with it. Shorter phrases are counted from longer ones, level by level.
* A node that passes nearly all its flow to one longer phrase lies on an unbranched path. It
  is compacted into that phrase.

A phrase is no more frequent than its rarest pair of words. Pairs are therefore counted first,
in a table of hashed cells, and paths are cut at pairs that are too rare for any phrase. Two
pairs in one cell only make it look more frequent, so nothing is lost, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.batches import small_batches
from cartlake.llm.components import cut
from cartlake.llm.frequent_cells import CELLS, cells_of, check_cells, frequent_cells, is_frequent
from cartlake.llm.words import hash_words, mix

LONGEST = 4
KEPT_SHARE = 80  # per cent of a phrase's occurrences in a longer one that compact it
_CHUNK = 400_000  # words counted together
_PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)


class Chunk:
    """Words of several texts in a row, with their pairs."""

    def __init__(self, words: list[bytes], lengths: list[int], langs: list[tuple[str, int]]) -> None:
        """``lengths`` are those of the pieces, ``langs`` the languages with their numbers
        of words."""
        self.words = words
        self.langs = [lang for lang, _ in langs]
        self.lang = np.repeat(np.arange(len(langs)), [n for _, n in langs])
        seeds = np.array([xxhash.xxh3_64_intdigest(lang) for lang in self.langs], np.uint64)
        self.codes = mix(hash_words(words), seeds[self.lang])
        #: words from each place to the end of its piece
        self.left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(words))
        self.pairs = np.append(mix(self.codes[:-1], self.codes[1:]), np.uint64(0))


def _chunks(rows: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    words, lengths, langs = [], [], []
    for batch in rows:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            before = len(words)
            for piece in text.as_py().lower().translate(_PIECE_ENDS).split(b"\n"):
                own = piece.split()
                if own:
                    words += own
                    lengths.append(len(own))
                if len(words) - before > _CHUNK:  # very long texts are counted in parts
                    langs.append((lang, len(words) - before))
                    yield Chunk(words, lengths, langs)
                    words, lengths, langs, before = [], [], [], 0
            if len(words) > before:
                langs.append((lang, len(words) - before))
            if len(words) > _CHUNK:
                yield Chunk(words, lengths, langs)
                words, lengths, langs = [], [], []
    if words:
        yield Chunk(words, lengths, langs)


def _frequent_pairs(texts: DataFrame, min_count: int, pair_cells: int) -> np.ndarray:
    """A bitmap of the cells whose pairs occur ``min_count`` times together."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(rows):
            cells, counts = np.unique(cells_of(chunk.pairs[chunk.left > 1], pair_cells), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(counts.astype(np.int64))], ["cell", "n"])

    return frequent_cells(texts.mapInArrow(batches, "cell long, n long"), [min_count], pair_cells)[0]


def _longest_phrases(texts: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """``(lang, phrase, size, n)``: how often each phrase is the longest one of frequent
    pairs, up to ``LONGEST`` words, that starts at a place."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(rows):
            linked = (chunk.left > 1) & is_frequent(chunk.pairs, shared.value)
            size = np.ones(len(chunk.words), np.int64)
            going, codes = linked, chunk.codes
            for step in range(1, LONGEST):
                size += going
                ahead = np.append(chunk.codes[step:], np.zeros(step, np.uint64))[:len(codes)]
                codes = np.where(going, mix(codes, ahead), codes)
                going = going & np.append(linked[step:], np.zeros(step, bool))[:len(codes)]
            _, places, counts = np.unique(codes, return_index=True, return_counts=True)
            words, sizes = chunk.words, size[places]
            phrases = [b" ".join(words[at:at + n]) for at, n in zip(places.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunk.langs).take(pa.array(chunk.lang[places])), pa.array(phrases, pa.binary()).cast(pa.string()),
                 pa.array(sizes.astype(np.int32)), pa.array(counts.astype(np.int64))], ["lang", "phrase", "size", "n"])

    return texts.mapInArrow(batches, "lang string, phrase string, size int, n long")


def phrase_counts(texts: DataFrame, min_count: int, pair_cells: int) -> DataFrame:
    """``(lang, phrase, size, n)`` of all phrases of up to ``LONGEST`` words that occur
    ``min_count`` times in ``texts(lang, content)``; the phrase of no words counts all."""
    flow = _longest_phrases(texts, _frequent_pairs(texts, min_count, pair_cells)).withColumn("counted", F.lit(False))
    for size in range(LONGEST, 0, -1):
        nodes = flow.groupBy("lang", "phrase", "size", "counted").agg(F.sum("n").alias("n"))
        full = (F.col("size") == size) & ~F.col("counted")
        shorter = F.struct(F.substring_index("phrase", " ", size - 1).alias("phrase"), F.lit(size - 1).alias("size"),
                           F.lit(False).alias("counted"))
        own = F.struct("phrase", "size", (full | F.col("counted")).alias("counted"))
        # a phrase of this size is counted now, and flows on into the one without its last word
        rows = F.when(~full, F.array(own)).when(F.col("n") >= min_count, F.array(own, shorter)).otherwise(F.array(shorter))
        flow = nodes.select("lang", "n", F.inline(rows))
    return flow.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))


def _words(phrase: str | Column, start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def _compact(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that mostly occur inside one longer phrase."""
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
            F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: _words("phrase", at, size)))))
    longer = cut(phrases.where("size > 2").select("lang", inner.alias("phrase"), "n")
                 .groupBy("lang", "phrase").agg(F.max("n").alias("most")))
    share = F.col("most").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * KEPT_SHARE
    return phrases.join(longer, ["lang", "phrase"], "left").where(F.col("most").isNull() | ~share).drop("most")


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, pair_cells: int = CELLS) -> DataFrame:
    """The ``top`` phrases of 2 to ``LONGEST`` words of every language of ``docs(text, lang)``:
    ``(lang, rank, phrase, a, l, r, n, score)``, best first, then by falling ``a``, then by
    the phrase's bytes.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words
    of the language; ``score`` is 2,000,000 a / (l + r), rounded down, so a million means that
    the parts never occur apart. Phrases don't cross punctuation or line ends, and only A-Z
    are lower-cased. Phrases under ``min_count`` and those compacted into a longer one are
    left out. Null text is empty; documents without a language share the language ``und``.

    ``pair_cells``, a multiple of 32,768, is the size of the table of pairs, which every task
    gets as a bitmap of an eighth as many bytes. It changes no result; a larger corpus is
    counted with less shuffling in a larger table."""
    check_cells(pair_cells)
    texts = small_batches(docs).select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("content"))
    counts = cut(phrase_counts(texts, min_count, pair_cells))
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    cuts = _compact(counts.where("size > 1")).select(
        "lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = (cuts.withColumn("part", _words("phrase", F.lit(1), F.col("k")))
            .join(parts, ["lang", "part"]).withColumnRenamed("times", "l")
            .withColumn("part", _words("phrase", F.col("k") + 1, F.col("size") - F.col("k")))
            .join(parts, ["lang", "part"]).withColumnRenamed("times", "r"))
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    weakest = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
               .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    total = counts.where("size = 0").select("lang", "n")
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
