"""Lake storage reports over a file listing ``(path, modification_time, length)``: the
manifest, bytes per zone and the lifecycle plan. Reports only; nothing is deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.calendar import DEFAULT_AS_OF, as_of_lit

DATASET_ZONES = ("raw", "processed", "curated")

# Default lifecycle policy, in days of age: (zone, infrequent access, archive, expire).
# None means the zone has no such rule.
RETENTION_POLICY = (
    ("raw", 30, 90, 365),
    ("processed", 60, 180, None),
    ("curated", 90, None, None),
    ("query-results", None, None, 7),
)


def _zone() -> F.Column:
    return F.substring_index("path", "/", 1)


def file_manifest(listing: DataFrame, prefix: str = "") -> DataFrame:
    """Every file under a case-sensitive path prefix, with zone and dataset."""
    rows = listing.where(F.col("path").startswith(prefix)) if prefix else listing
    zone = _zone()
    dataset = F.when(zone.isin(*DATASET_ZONES) & F.col("path").contains("/"),
                     F.split("path", "/").getItem(1))
    return rows.select(
        "path", zone.alias("zone"), dataset.alias("dataset"),
        F.col("length").alias("size_bytes"),
        F.col("modification_time").alias("last_modified"),
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List a directory tree as (path relative to root, modification_time, length),
    empty files included. Only file metadata is read, through the Hadoop file system
    listing that Spark's own file sources use; no content is opened."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = fs.makeQualified(base).toString().rstrip("/") + "/"
    rows = []
    it = fs.listFiles(base, True)
    while it.hasNext():
        status = it.next()
        full = status.getPath().toString()
        rows.append((full[len(prefix):] if full.startswith(prefix) else full,
                     status.getModificationTime() * 1000, status.getLen()))
    listed = spark.createDataFrame(rows, "path string, mtime_micros long, length long")
    return listed.select("path", F.timestamp_micros("mtime_micros").alias("modification_time"),
                         "length")


def storage_usage(listing: DataFrame) -> DataFrame:
    return listing.groupBy(_zone().alias("zone")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("total_bytes"),
    ).orderBy(F.desc("total_bytes"), "zone")


def retention_plan(listing: DataFrame, as_of: str = DEFAULT_AS_OF,
                   policy=RETENTION_POLICY) -> DataFrame:
    """Tier or expiry per file from its zone and whole days of age (floor, negative for
    files newer than as_of). The policy is a handful of rows joined by broadcast."""
    spark = listing.sparkSession
    rules = spark.createDataFrame(
        list(policy), "zone string, infrequent int, archive int, expire int")
    age_micros = F.unix_micros(as_of_lit(as_of)) - F.unix_micros(F.col("modification_time"))
    files = listing.select("path", _zone().alias("zone"),
                           F.floor(age_micros / 86_400_000_000).cast("int").alias("age_days"))
    joined = files.join(F.broadcast(rules), "zone", "left")
    age = F.col("age_days")
    action = (
        F.when(F.col("expire").isNotNull() & (age >= F.col("expire")), "expire")
        .when(F.col("archive").isNotNull() & (age >= F.col("archive")), "archive")
        .when(F.col("infrequent").isNotNull() & (age >= F.col("infrequent")), "infrequent")
        .otherwise("keep")
    )
    return joined.select("path", "zone", "age_days", action.alias("action"))
