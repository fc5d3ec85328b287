"""Raw landing formats and processed-zone writers.

CSV: every column is read as text. Spark maps the columns of all files in one read by
position, so files are grouped by header line and each group is read with its own
header, then the groups are unioned by name; a file with reordered columns is read
correctly. Doubled quotes are the escape, as in the landing files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.contracts import DatasetContract

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
               "mode": "PERMISSIVE"}
# Reading back an export: an unquoted empty field is null, a quoted "" is the empty string.
CSV_READBACK_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000null", "emptyValue": ""}


def literal_path(path: str) -> str:
    """A file's name as a path to read: characters that readers take for a pattern are
    escaped."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def decoded_path(uri: str) -> str:
    """The path behind a file name that Spark reports for a row, which is URL-encoded."""
    return literal_path(unquote(uri))


def read_csv_text(spark: SparkSession, paths: Sequence[str] | str,
                  columns: Sequence[str]) -> DataFrame:
    """Headered CSV files as text columns, aligned by header name; a column a file lacks
    is null. ``source_file`` records the file each row came from."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*columns, "source_file"]))
    # A file's header is the first line of its first block. Row ids grow with row order
    # inside a task, and the first block is read by one task, so the least id there is
    # the header; only one row per file survives the partial aggregate.
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("rid"), "value")
    first_lines = (lines.where(F.col("block") == 0).groupBy("file")
                   .agg(F.min_by("value", "rid").alias("header")))
    groups: dict[str, list[str]] = {}
    for row in first_lines.collect():  # one row per file: its name and header only
        groups.setdefault(row["header"], []).append(decoded_path(row["file"]))
    out = None
    for header, files in groups.items():
        names = [h.strip().strip('"') for h in header.split(",")]
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        part = spark.read.options(**CSV_OPTIONS).schema(schema).csv(files)
        part = part.select(*[F.col(c) if c in names else F.lit(None).cast("string").alias(c)
                             for c in columns],
                           F.col("_metadata.file_path").alias("source_file"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], T.StructType(
            [T.StructField(c, T.StringType()) for c in [*columns, "source_file"]]))
    return out


def read_csv(spark: SparkSession, path: str, contract: DatasetContract) -> DataFrame:
    """Every contract column as text, aligned by header name."""
    return read_csv_text(spark, path, [f.name for f in contract.schema.fields])


def read_csv_typed(spark: SparkSession, path: str, contract: DatasetContract) -> DataFrame:
    """Headered CSV (quoted multi-line fields allowed) cast to the declared schema; a
    value that does not cast becomes null. Text is kept exactly, padding included."""
    text = read_csv(spark, path, contract)
    return text.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in contract.schema.fields],
        "source_file")


def read_jsonl(spark: SparkSession, path: str, contract: DatasetContract,
               corrupt_column: str = "_corrupt_record") -> DataFrame:
    """JSON Lines with the declared schema; lines that are not strict JSON (single quotes
    included) land in ``corrupt_column`` for the caller to keep apart; empty lines are
    skipped."""
    schema = T.StructType(list(contract.schema.fields)
                          + [T.StructField(corrupt_column, T.StringType())])
    return (spark.read.schema(schema).option("mode", "PERMISSIVE")
            .option("allowSingleQuotes", "false")
            .option("columnNameOfCorruptRecord", corrupt_column).json(path))


def split_corrupt(df: DataFrame, corrupt_column: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """(parsed rows, rejected lines) of an already stored parse result; Spark does not
    query the corrupt-record column of a raw JSON scan on its own."""
    good = df.where(F.col(corrupt_column).isNull()).drop(corrupt_column)
    bad = df.where(F.col(corrupt_column).isNotNull()).select(corrupt_column)
    return good, bad


def read_jsonl_split(spark: SparkSession, path: str, contract: DatasetContract, staging: str,
                     corrupt_column: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """Parse JSON Lines once into ``staging`` (Parquet), then return (rows, rejected
    lines) from the stored result."""
    read_jsonl(spark, path, contract, corrupt_column).write.mode("overwrite").parquet(staging)
    return split_corrupt(spark.read.parquet(staging), corrupt_column)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                      mode: str = "overwrite", dynamic: bool = False) -> None:
    """Snappy Parquet, partitioned. The rebalance hint lets adaptive execution size the
    output files per partition value (split hot days, merge small ones).
    ``dynamic`` replaces only the partitions present in ``df``."""
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode(mode).option("compression", "snappy")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partition(df: DataFrame, path: str, values: dict[str, object]) -> None:
    """Replace one partition of the table at ``path`` by ``df``, also where ``df`` has no
    rows, which replacing partitions by their rows cannot express."""
    folder = "/".join(f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
                      for name, value in values.items())
    write_partitioned(df.drop(*values), f"{path}/{folder}")


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV; fields with commas, quotes or newlines are quoted, quotes doubled,
    nulls empty, spaces at the ends of a value kept."""
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("quote", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_jsonl(df: DataFrame, path: str) -> None:
    """One JSON object per line; null fields are written, not dropped."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
