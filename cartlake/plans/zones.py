"""Jobs that change several stored tables at once: loading landing files, publishing the
dashboard's reports and erasing customers. Each writes its results first and then switches
all of its tables to them in one step."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.contracts import DATASETS
from cartlake.functions.calendar import DEFAULT_AS_OF, as_of_lit
from cartlake.operators import landing
from cartlake.operators.records import file_records, raw_table
from cartlake.plans import reports
from cartlake.plans.lake import open_lake
from cartlake.session import use_utc, work_path
from cartlake.sources.files import literal_path
from cartlake.sources.versions import VersionedTables

log = logging.getLogger("cartlake")
RECORD_IDS = {"transactions": "transaction_id", "products": "product_id", "clickstream": "session_id",
              "reviews": "review_id"}


def load_files(spark: SparkSession, files: DataFrame, known: DataFrame, zone: str,
               as_of: str = DEFAULT_AS_OF) -> VersionedTables:
    """Append the records of every valid new file of ``files`` to the raw table of its dataset
    in the versioned folder ``zone``.

    A file is new if neither the ledger ``known`` nor the zone's own ledger has its bytes.
    The records, the malformed ones kept apart in ``malformed_records``, and the ledger
    change in one step, so after a stop halfway the next run loads the same files again and
    none twice. Without new files nothing changes."""
    use_utc(spark)
    tables = VersionedTables(spark, zone)
    own = tables.read("file_ledger")
    ledger = known if own is None else known.unionByName(own)
    verdict_path = work_path(spark, "landing-verdicts")
    landing.validate_files(files, ledger.dropDuplicates(["file_hash"])).write.parquet(verdict_path)
    valid = spark.read.parquet(verdict_path).where("valid")

    record_path = work_path(spark, "landing-records")
    fresh = files.join(valid.select("path", "dataset"), "path")
    file_records(fresh).write.partitionBy("dataset").parquet(record_path)
    records = spark.read.schema("path string, record_number long, record string, malformed string, dataset string") \
        .parquet(record_path)
    loaded = [row["dataset"] for row in valid.select("dataset").distinct().collect()]
    if not loaded:
        return tables
    new = {name: [tables.stage(name, raw_table(records, DATASETS[name]))] for name in loaded}
    new["malformed_records"] = [tables.stage("malformed_records", records.where("malformed is not null")
                                             .select("path", "dataset", "record_number", F.col("malformed").alias("text")))]
    new["file_ledger"] = [tables.stage("file_ledger", landing.new_ledger_rows(valid, ledger, as_of_lit(as_of)))]
    return tables.commit(append=new)


def load_landing(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Load the valid new landing files and list every record of the raw tables with its ids.
    Other jobs read the tables when the session's ``cartlake.loadedZone`` names ``zone``."""
    lake = open_lake(spark, root)
    tables = load_files(spark, lake.raw("landing_files"), lake.raw("file_ledger"),
                        zone or work_path(spark, "loaded"))
    out = spark.createDataFrame([], "path string, dataset string, record_number bigint, record_id string, "
                                    "customer_id string, product_id string")
    for name, key in RECORD_IDS.items():
        rows = tables.read(name)
        if rows is not None:
            out = out.union(rows.select(
                F.col("source_file"), F.lit(name), "record_number", F.col(key),
                *[F.col(c) if c in rows.columns else F.lit(None).cast("string") for c in ("customer_id", "product_id")]))
    return out


def _customer_ltv(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return reports.customer_ltv(spark, root)  # over all history


DASHBOARD = {"daily_kpis": reports.daily_kpis, "top_products": reports.top_products,
             "conversion_funnel": reports.conversion_funnel, "customer_ltv": _customer_ltv,
             "current_kpis": reports.current_kpis}


def refresh_dashboard(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      zone: str | None = None) -> DataFrame:
    """Compute the dashboard's five reports for one moment and publish them to the versioned
    folder ``zone`` together. If one fails, its error is raised and the former ones stay."""
    tables = VersionedTables(spark, zone or work_path(spark, "dashboard"))
    new = {name: [tables.stage(name, report(spark, root, as_of=as_of))] for name, report in DASHBOARD.items()}
    tables = tables.commit(replace=new)
    counts = [tables.read(name).agg(F.lit(name).alias("report"), as_of_lit(as_of).alias("as_of"),
                                    F.count("*").alias("row_count")) for name in DASHBOARD]
    out = counts[0]
    for count in counts[1:]:
        out = out.union(count)
    return out


ERASED_BY_DEFAULT = ("cust_990000001", "cust_990000002", "cust_000000001")
CUSTOMER_TABLES = ("transactions", "clickstream", "reviews")


def erase_rows(tables: VersionedTables, rows: dict[str, DataFrame], customers: Sequence[str]) -> DataFrame:
    """Store ``rows``, tables by name, in ``tables`` without those of ``customers``, and count
    them. Anonymous clickstream rows go too where their session also has a row of a listed
    customer. Only files that hold an erased row are written anew; the others are taken over
    as they are. All tables change in one step."""
    spark = tables.spark
    listed = F.coalesce(F.col("customer_id").isin(list(customers)), F.lit(False))
    new, counts = {}, []
    for name, table in rows.items():
        marked = table.withColumn("_file", F.col("_metadata.file_path")).withColumn("_erased", listed)
        if "session_id" in table.columns:
            sessions = table.where(listed).select("session_id").distinct().withColumn("_linked", F.lit(True))
            marked = (marked.join(sessions, "session_id", "left")
                      .withColumn("_erased", listed | (F.col("customer_id").isNull() & F.col("_linked").isNotNull()))
                      .drop("_linked"))
        per_file = marked.groupBy("_file").agg(F.count("*").alias("n"), F.count_if("_erased").alias("erased")).collect()
        touched = [row["_file"] for row in per_file if row["erased"]]
        new[name] = [literal_path(row["_file"]) for row in per_file if not row["erased"]]
        if touched or not new[name]:
            kept = marked.where(F.col("_file").isin(touched) & ~F.col("_erased")).select(*table.columns)
            new[name].append(tables.stage(name, kept))
        counts.append((name, sum(row["n"] for row in per_file), sum(row["erased"] for row in per_file)))
    tables = tables.commit(replace=new)
    out = [(name, before, erased, tables.read(name).count()) for name, before, erased in counts]
    for name, before, erased, kept in out:
        if before != erased + kept:
            raise RuntimeError(f"{name}: {kept} rows kept of {before} with {erased} to erase")
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_erased bigint, rows_kept bigint")


def erase_customers(spark: SparkSession, root: str, customers: Sequence[str] = ERASED_BY_DEFAULT,
                    zone: str | None = None) -> DataFrame:
    """Erase customers from the raw transactions, clickstream and reviews. The tables without
    them are stored in the versioned folder ``zone``; where it holds them already, a later
    request goes on from there."""
    lake = open_lake(spark, root)
    tables = VersionedTables(spark, zone or work_path(spark, "erased"))
    stored = {name: tables.read(name) for name in CUSTOMER_TABLES}
    return erase_rows(tables, {name: lake.raw(name) if rows is None else rows for name, rows in stored.items()},
                      customers)
