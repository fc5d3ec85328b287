"""From raw documents to training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns what the next one works on. All but
the last return whole rows of ``docs``, with all their columns. A doc_id names one
document: rows that share it go together, and rows without one stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartlake.llm.decontamination import benchmark_leaks
from cartlake.llm.exact_duplicates import exact_duplicates
from cartlake.llm.language import language_of, train_languages
from cartlake.llm.near_duplicates import near_duplicates
from cartlake.llm.packing import pack_documents
from cartlake.session import work_path
from cartlake.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that are in none of the labelled languages, or have no letter. Where no
    document has a label there is no language to compare with, and every text with a letter
    stays."""
    model, text = train_languages(docs), docs["text"].cast("string")
    if not model.languages:
        return docs.where(text.rlike(r"\p{L}"))
    return docs.where(~language_of(model)(text)["rejected"])


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    copies = exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    copies = near_duplicates(docs, shingle=4, max_bits=4).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    leaks = benchmark_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact_duplicates", drop_exact_duplicates),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``. Each result is written to the shared
    work folder and read again, so a lost executor costs one stage's tasks at most."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
