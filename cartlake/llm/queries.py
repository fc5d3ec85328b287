"""The corpus operators over a folder of tables, with production parameters. Each job
takes ``(spark, folder)`` and returns one compact row per document, page or piece; texts,
spans and files come from the operators themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.collocations import collocations
from cartlake.llm.decontamination import benchmark_leaks
from cartlake.llm.exact_duplicates import exact_duplicates
from cartlake.llm.language import identify_languages, train_languages
from cartlake.llm.line_templates import drop_recurring_lines
from cartlake.llm.near_duplicates import near_duplicates
from cartlake.llm.packing import pack_documents
from cartlake.llm.page_text import extract_pages
from cartlake.llm.personal_data import KINDS, SECRET, find_personal_data
from cartlake.llm.ranked_search import search_documents
from cartlake.llm.repeated_spans import remove_repeated_spans
from cartlake.llm.repeated_windows import remove_repeated_windows
from cartlake.llm.token_files import add_starts, read_shards, write_token_files
from cartlake.session import work_path
from cartlake.sources.tables import read_table


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document. A third of the documents, chosen by their id, is held
    out: their labels are never seen, so they measure the classifier."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return drop_recurring_lines(read_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    return extract_pages(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document when passages of 400 bytes and more that occur
    elsewhere are removed, as sizes and a digest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_spans(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"), (F.col("n_bytes") - length).alias("n_kept"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 ids."""
    return pack_documents(read_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(spans: str | Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document. The counts and the digest cover the
    regular forms; ``spans`` also lists what only the context gives away."""
    found = find_personal_data(read_table(spark, root, "documents"))
    counts = [F.size(_of_kind("regular", kind)).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    every = F.concat("regular", "discovered")
    by_kind = F.flatten(F.array(*[F.array_sort(_of_kind(every, kind)) for kind in (*KINDS, SECRET)]))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("regular")), 256).alias("base_sha256"),
                        _listed(by_kind).alias("spans"), F.size("discovered").cast("long").alias("n_discovered"),
                        F.size(_of_kind("discovered", SECRET)).cast("long").alias("n_secret"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=4, max_bits=4).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files and read them back: place, size and checksum."""
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path)
    documents = read_shards(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return add_starts(spark, path, documents).select("doc_id", "start", "n_tokens", "ids_crc32")


def documents_without_repeated_windows(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 13-word windows that an earlier document
    has, as numbers of words and a digest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeated_windows(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", length.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
        (F.col("n_words") - length).alias("n_kept"))


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    return search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    return collocations(read_table(spark, root, "documents"))
