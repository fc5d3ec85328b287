"""Removal of boilerplate lines whose template recurs across documents, in DataFrame
functions only.

Lines run through a tree of fixed depth: first by their number of words, then by their
leading words. Lines in one leaf are alike but for their variable fields. Digits are
variable everywhere. Of the words behind the leading ones, more than half must be constant, so
a line's own words tell which: those at least as common at their place as its median word.
The others are fields. This holds however many notices share a leaf and however large the
corpus is. Lines whose template many documents have go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.llm.components import cut

VARIABLE = "<*>"
_PLACES_LOG2 = 22
#: share of the documents with its rarest constant word that must have a template with fields;
#: words that are merely common at their places rarely meet in one line
_TOGETHER = 0.5


def _masked(line: Column) -> Column:
    """A line with single spaces and every run of digits as one 0."""
    return F.regexp_replace(F.trim(F.regexp_replace(line, r"\s+", " ")), "[0-9]+", "0")


def _leaf(line: Column, depth: int) -> Column:
    """Where a line ends up in the tree: its number of words and its leading words."""
    words = F.split(line, " ")
    return F.xxhash64(F.size(words), F.slice(words, 1, depth))


def _place(leaf: Column) -> tuple[Column, Column]:
    """A leaf's word and bit in a table of 2^22 bits."""
    place = F.shiftrightunsigned(leaf, 64 - _PLACES_LOG2)
    return F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")


def _may_be_in(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """``lines`` without most of those whose leaf is not in ``leaves``. The table of bits
    has at most 65,536 rows, whatever the input, so every task can have it; lines of
    other leaves that share a bit remain for the join to settle."""
    word, bit = _place(F.col("leaf"))
    table = leaves.groupBy(word.alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return (lines.withColumn("word", word).join(F.broadcast(table), "word")
            .where(F.call_function("shiftrightunsigned", F.col("bits"), bit).bitwiseAND(F.lit(1)) == 1)
            .drop("word", "bits"))


def _documents() -> Column:
    """How many documents a group of rows ``(owner, n)`` comes from: ``n`` each, but one for
    all rows that share an owner."""
    return F.coalesce(F.sum(F.when(F.col("owner").isNull(), F.col("n"))), F.lit(0)) + F.count_distinct("owner")


def line_templates(lines: DataFrame, depth: int, min_docs: int) -> DataFrame:
    """``(name, template, n_docs)`` of every masked line whose template recurs in
    ``min_docs`` documents; a line's name is its hash, which stands for it next to each of
    its words. ``lines(doc, lines)`` holds the distinct masked lines of each document.
    Leaves that few documents reach are left first, by their hash alone; only the lines of
    the others are gathered. A document counts once, however many of its lines are alike."""
    leaves = F.array_distinct(F.transform("lines", lambda line: _leaf(line, depth)))
    busy = cut(lines.select(F.explode(leaves).alias("leaf")).groupBy("leaf").agg(F.count("*").alias("reached"))
               .where(F.col("reached") >= min_docs).select("leaf"))
    tree = lines.select("doc", F.explode("lines").alias("line")).withColumn("leaf", _leaf(F.col("line"), depth))
    # documents with a single line in a leaf can be added up; the others stay apart as owners
    tree = (_may_be_in(tree, busy).join(busy, "leaf").groupBy("leaf", "doc")
            .agg(F.collect_list("line").alias("lines"))
            .select("leaf", F.when(F.size("lines") > 1, F.col("doc")).alias("owner"), F.explode("lines").alias("line")))
    tree = cut(tree.groupBy("leaf", "line", "owner").agg(F.count("*").alias("n"))
               .withColumn("name", F.xxhash64("line")))
    words = F.posexplode(F.split("line", " ")).alias("place", "word")
    common = (tree.select("leaf", "owner", "n", words).groupBy("leaf", "place", "word")
              .agg(_documents().alias("docs")).where(F.col("docs") >= min_docs))
    words_of = (tree.select("leaf", "name", "line").distinct().select("leaf", "name", words)
                .join(common, ["leaf", "place", "word"], "left").groupBy("leaf", "name")
                .agg(F.array_sort(F.collect_list(F.struct("place", "word", "docs"))).alias("words")))
    # in rising order, so that the upper half begins at the word that the rarest constant one equals
    own = F.array_sort(F.transform(F.slice("words", depth + 1, F.greatest(F.size("words") - depth, F.lit(0))),
                                   lambda w: F.coalesce(w["docs"], F.lit(0))))
    words_of = words_of.withColumn("rarest", F.get(own, F.floor((F.size(own) - 1) / 2).cast("int")))
    text = F.array_join(F.transform("words", lambda w: w["word"]), " ")
    fields = F.array_join(F.transform("words", lambda w: F.when(
        (w["place"] < depth) | (w["docs"] >= F.col("rarest")), w["word"]).otherwise(VARIABLE)), " ")
    templates = words_of.select("name", F.inline(F.array_compact(F.array(
        F.struct(text.alias("template"), F.lit(0).alias("rarest")),
        F.when((F.col("rarest") >= min_docs) & (fields != text),
               F.struct(fields.alias("template"), F.col("rarest").alias("rarest")))))))
    recurring = (templates.join(tree.select("name", "owner", "n"), "name").groupBy("template", "rarest")
                 .agg(_documents().alias("n_docs"))
                 .where((F.col("n_docs") >= min_docs) & (F.col("n_docs") >= _TOGETHER * F.col("rarest"))))
    return templates.join(recurring, ["template", "rarest"]).select("name", "template", "n_docs")


def drop_recurring_lines(docs: DataFrame, depth: int = 3, min_docs: int = 10) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` per row of ``docs(doc_id, text)``: the text
    without the lines whose template occurs in ``min_docs`` or more documents.

    ``depth`` leading words lead to a leaf, and more than half of a template's other words
    are constant. Blank lines stay. Null text counts as empty, and a
    document all of whose lines recur keeps an empty text. Repeated rows count as
    documents of their own and are returned as often as they occur."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    masked = texts.select("row", F.transform(F.split("text", "\n"), _masked).alias("lines"))
    # repeated rows share their hash, so documents are told apart by a number of their own
    lines = masked.select(F.monotonically_increasing_id().alias("doc"),
                          F.array_remove(F.array_distinct("lines"), "").alias("lines"))
    dropped = line_templates(lines, depth, min_docs).select("name").distinct()
    places = (masked.select("row", F.posexplode(F.transform("lines", lambda x: F.xxhash64(x))).alias("place", "name"))
              .join(dropped, "name").groupBy("row").agg(F.collect_set("place").alias("places")))
    split = F.split("text", "\n")
    keep = F.filter(split, lambda line, i: ~F.array_contains("places", i))
    return texts.join(places, "row", "left").select(
        "doc_id", F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(keep, "\n")).alias("text"),
        F.size(split).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_dropped"))
