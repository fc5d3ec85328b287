"""Jobs for landing-file checks, lake storage reports and data-quality checks, each over
a lake snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.calendar import DEFAULT_AS_OF
from cartlake.operators import landing, quality, storage
from cartlake.plans.lake import open_lake


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return open_lake(spark, root).raw("landing_files")


def route_files(spark: SparkSession, root: str) -> DataFrame:
    return landing.route_files(_landing(spark, root))


def flag_large_files(spark: SparkSession, root: str,
                     limit: int = landing.LARGE_FILE_BYTES) -> DataFrame:
    return landing.flag_large_files(_landing(spark, root), limit)


def check_file_format(spark: SparkSession, root: str) -> DataFrame:
    return landing.check_file_format(_landing(spark, root))


def check_file_encoding(spark: SparkSession, root: str) -> DataFrame:
    return landing.check_file_encoding(_landing(spark, root))


def check_csv_headers(spark: SparkSession, root: str) -> DataFrame:
    return landing.check_csv_headers(_landing(spark, root))


def check_json_fields(spark: SparkSession, root: str,
                      sample: int = landing.JSON_SAMPLE_LINES) -> DataFrame:
    return landing.check_json_fields(_landing(spark, root), sample)


def find_duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return landing.find_duplicate_files(lake.raw("landing_files"), lake.raw("file_ledger"))


def file_manifest(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    return storage.file_manifest(open_lake(spark, root).raw("lake_files"), prefix)


def storage_usage(spark: SparkSession, root: str) -> DataFrame:
    return storage.storage_usage(open_lake(spark, root).raw("lake_files"))


def retention_plan(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return storage.retention_plan(open_lake(spark, root).raw("lake_files"), as_of)


def check_range(spark: SparkSession, root: str, table: str = "reviews",
                column: str = "rating", lo: float = 1, hi: float = 5) -> DataFrame:
    return quality.check_range(open_lake(spark, root).raw(table), table, column, lo, hi)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    parent = lake.raw("products")
    return quality.check_references(
        lake.transactions(), parent, "product_id", "transactions", "products"
    ).unionByName(quality.check_references(
        lake.reviews(), parent, "product_id", "reviews", "products"))


def check_business_rules(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    return quality.check_business_rules(lake.transactions(), lake.reviews(), as_of)


def quality_scorecard(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    return quality.quality_scorecard(lake.transactions(), lake.products(), lake.clickstream(),
                                     lake.reviews(), as_of, raw_tx=lake.raw("transactions"))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_drift(open_lake(spark, root).raw("transactions"))


def quality_trends(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_trends(open_lake(spark, root).raw("transactions"))
