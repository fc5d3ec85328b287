"""Read the lake's tables. A lake snapshot is a folder holding one Parquet table per
dataset, ``<root>/<name>.parquet``; columns are pruned and filters pushed to the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("transactions", "products", "clickstream", "reviews", "landing_files",
              "file_ledger", "lake_files")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def register_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under their dataset names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
