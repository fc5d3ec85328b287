"""Jobs that write tables: the transaction ETL, the three conform jobs, exports, catalog
registration, reprocessing one day, the publish gate and the whole-lake refresh.

Each job writes under the folder it is given (or a fresh folder under the session's
checkpoint root) and returns the written table read back, so callers see exactly what
is stored.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.contracts import CLEAN_TRANSACTIONS_SCHEMA
from cartlake.functions.calendar import DEFAULT_AS_OF, as_of_lit, date_lit
from cartlake.operators import cleaning, landing, quality, sales
from cartlake.operators.discovery import column_types
from cartlake.operators.records import file_records
from cartlake.plans.lake import open_lake
from cartlake.session import use_utc, work_path
from cartlake.sources import files
from cartlake.sources.versions import VersionedTables

CLEAN_SCHEMA = CLEAN_TRANSACTIONS_SCHEMA
DAY_PARTS = ("year", "month", "day")
log = logging.getLogger("cartlake")


def read_processed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


@dataclass
class EtlResult:
    table: DataFrame
    counts: dict = field(default_factory=dict)
    status_distribution: DataFrame | None = None
    revenue_summary: DataFrame | None = None


def run_transaction_etl(spark: SparkSession, raw: DataFrame, target: str,
                        as_of: str = DEFAULT_AS_OF, report: bool = True) -> EtlResult:
    """Clean raw transaction text and replace the day-partitioned table at ``target``.
    Row counts at each stage and the sum, mean, min and max of totals are observed
    during the single write, not by extra scans."""
    use_utc(spark)
    read_obs, valid_obs, written_obs = (Observation("rows_read"), Observation("rows_valid"),
                                        Observation("rows_written"))
    count = F.count(F.lit(1)).alias("n")
    typed = (
        raw.observe(read_obs, count)
        .select("transaction_id", "customer_id", "product_id", "quantity", "price",
                "total_amount", "transaction_date", "status")
        .transform(cleaning.parse_transactions)
        .transform(cleaning.repair_totals)
        .transform(cleaning.filter_valid)
        .observe(valid_obs, count)
    )
    clean = (
        typed.transform(cleaning.deduplicate)
        .transform(cleaning.add_audit_columns, as_of)
        .transform(cleaning.add_partition_columns)
        .transform(cleaning.add_revenue_category)
        .transform(cleaning.add_time_features)
        .select(*cleaning.CLEAN_TRANSACTION_COLUMNS)
        .observe(written_obs, count, F.sum("total_amount").alias("total"),
                 F.min("total_amount").alias("low"), F.max("total_amount").alias("high"))
    )
    files.write_partitioned(clean, target, DAY_PARTS)
    table = read_processed(spark, target, CLEAN_SCHEMA).select(*cleaning.CLEAN_TRANSACTION_COLUMNS)
    counts = {
        "rows_read": read_obs.get.get("n", 0),
        "rows_valid": valid_obs.get.get("n", 0),
        "rows_written": written_obs.get.get("n", 0),
    }
    counts["rows_deduplicated"] = counts["rows_written"]
    written = written_obs.get
    n, total = written.get("n", 0), written.get("total")
    summary = spark.createDataFrame(
        [(total, float(total) / n if n and total is not None else None, written.get("low"),
          written.get("high"))],
        "total_revenue decimal(38,2), avg_transaction_value double, "
        "min_transaction decimal(21,2), max_transaction decimal(21,2)")
    result = EtlResult(table, counts, sales.status_distribution(table), summary)
    if report:
        report_etl(result)
    return result


def report_etl(result: EtlResult) -> None:
    """Log the stage counts, rows per status (a small aggregate over one column of the
    written table) and the observed revenue summary."""
    log.info("transaction ETL rows: %s", result.counts)
    statuses = {r["status"]: r["count"] for r in result.status_distribution.collect()}
    log.info("transaction ETL rows per status: %s", statuses)
    log.info("transaction ETL totals: %s", result.revenue_summary.first().asDict())


def transaction_etl(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    target: str | None = None) -> DataFrame:
    """Clean the lake's raw transactions into a day-partitioned processed table."""
    lake = open_lake(spark, root, as_of)
    target = target or work_path(spark, "processed-transactions")
    return run_transaction_etl(spark, lake.raw("transactions"), target, as_of).table


def conform_products(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    lake = open_lake(spark, root)
    target = target or work_path(spark, "processed-products")
    files.write_partitioned(cleaning.conform_products(lake.raw("products")), target)
    return read_processed(spark, target)


def conform_clickstream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    lake = open_lake(spark, root)
    target = target or work_path(spark, "processed-clickstream")
    files.write_partitioned(cleaning.conform_clickstream(lake.raw("clickstream")), target,
                            ("year", "month", "day", "hour"))
    out = read_processed(spark, target)
    return out.select(*cleaning.CLICKSTREAM_COLUMNS,
                      *[F.col(c).cast("int").alias(c) for c in ("year", "month", "day", "hour")])


def conform_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    lake = open_lake(spark, root)
    target = target or work_path(spark, "processed-reviews")
    files.write_partitioned(cleaning.conform_reviews(lake.raw("reviews")), target,
                            ("year", "month"))
    out = read_processed(spark, target)
    return out.select(*cleaning.REVIEW_COLUMNS,
                      *[F.col(c).cast("int").alias(c) for c in ("year", "month")])


# --- scans, exports and the catalog --------------------------------------------------

def scan_range(table: DataFrame, start: str, end: str,
               columns=("transaction_id", "customer_id", "total_amount", "status")) -> DataFrame:
    """Rows of a day-partitioned table whose partition date lies in [start, end]; the
    predicate is on partition columns only, so other days' files are never opened."""
    day = F.make_date("year", "month", "day")
    return table.where(day.between(date_lit(start), date_lit(end))).select(*columns)


def processed_table(spark: SparkSession, root: str, stored: str | None) -> str:
    """The path of a processed transaction table: ``stored`` where it is given, else a new
    one cleaned from the lake's raw rows."""
    if stored is None:
        stored = work_path(spark, "processed-transactions")
        transaction_etl(spark, root, target=stored)
    return stored


def scan_table(spark: SparkSession, root: str, start: str = "2025-02-01",
               end: str = "2025-02-07",
               columns=("transaction_id", "customer_id", "total_amount", "status"),
               stored: str | None = None) -> DataFrame:
    """Chosen columns of the days in range, from the table at ``stored`` or a new one."""
    table = read_processed(spark, processed_table(spark, root, stored), CLEAN_SCHEMA)
    return scan_range(table, start, end, columns)


EXPORT_COLUMNS = ("transaction_id", "customer_id", "product_id", "quantity", "price",
                  "total_amount", "transaction_date", "status")


def export_transactions_csv(clean: DataFrame, path: str) -> DataFrame:
    """Write cleaned transactions as headered CSV in the raw column order and return the
    export read back as text."""
    rendered = clean.select(
        *[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c == "transaction_date"
          else F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS])
    files.write_csv(rendered, path)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS])
    return clean.sparkSession.read.options(**files.CSV_READBACK_OPTIONS).schema(schema).csv(path)


def export_csv(spark: SparkSession, root: str) -> DataFrame:
    return export_transactions_csv(open_lake(spark, root).transactions(),
                                   work_path(spark, "export-transactions-csv"))


def export_reviews_jsonl(reviews: DataFrame, path: str) -> DataFrame:
    cols = cleaning.REVIEW_COLUMNS
    files.write_jsonl(reviews.select(*cols), path)
    schema = T.StructType([f for f in reviews.select(*cols).schema.fields])
    return reviews.sparkSession.read.schema(schema).json(path)


def export_jsonl(spark: SparkSession, root: str) -> DataFrame:
    return export_reviews_jsonl(open_lake(spark, root).reviews(),
                                work_path(spark, "export-reviews-jsonl"))


def register_partitioned_table(spark: SparkSession, name: str, path: str,
                               schema: T.StructType, partition_by=DAY_PARTS) -> None:
    """An external Parquet table over ``path``; re-registering is idempotent."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'")


def refresh_table_partitions(spark: SparkSession, name: str, partition_by=DAY_PARTS) -> DataFrame:
    """Register partitions that appeared on storage, then list every partition with its
    row count (computed from Parquet footers where possible)."""
    spark.catalog.recoverPartitions(name)
    return spark.table(name).groupBy(*partition_by).agg(F.count(F.lit(1)).alias("row_count"))


def refresh_partitions(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Register the table at ``stored``, or a new one, and list its day partitions."""
    target = processed_table(spark, root, stored)
    register_partitioned_table(spark, "processed_transactions", target, CLEAN_SCHEMA)
    refresh_table_partitions(spark, "processed_transactions")
    return refresh_table_partitions(spark, "processed_transactions").select(
        *[F.col(c).cast("int").alias(c) for c in DAY_PARTS], "row_count")


def discover_table(spark: SparkSession, root: str, dataset: str = "transactions") -> DataFrame:
    """List a raw dataset's columns with the types that fit all records of all its landing
    files, and register them as the view ``raw_<dataset>``. Records that are not whole are in
    the view ``raw_<dataset>_malformed``, with their file and number."""
    kind = landing.EXPECTED_EXTENSION[dataset]
    files_of = open_lake(spark, root).raw("landing_files").withColumn("dataset", landing.dataset_of(F.col("path")))
    readable = files_of.where((F.col("dataset") == dataset) & F.col("path").endswith(f".{kind}")
                              & landing.utf8_ok(F.col("content")))
    path, name = work_path(spark, f"discover-{dataset}"), f"raw_{dataset}"
    file_records(readable, any_object=True).write.parquet(path)
    records = spark.read.parquet(path)
    whole = records.where("record is not null")
    # one row per column
    columns = sorted(tuple(r) for r in column_types(whole, text_values=kind == "csv").collect())
    texts = F.from_json("record", "map<string,string>")
    whole.select(*[texts[column].try_cast(data_type).alias(column) for _, column, data_type, _ in columns],
                 F.col("path").alias("source_file")).createOrReplaceTempView(name)
    records.where("malformed is not null").select("path", "record_number", F.col("malformed").alias("text")) \
        .createOrReplaceTempView(f"{name}_malformed")
    return spark.createDataFrame(
        [(name, i, column, data_type, nullable) for i, (_, column, data_type, nullable) in enumerate(columns, 1)],
        "table_name string, position int, column string, data_type string, nullable boolean")


def register_lake_views(spark: SparkSession, root: str) -> None:
    """Cleaned datasets as SQL views: transactions, products, clickstream, reviews."""
    lake = open_lake(spark, root)
    lake.transactions().createOrReplaceTempView("transactions")
    lake.products().createOrReplaceTempView("products")
    lake.clickstream().createOrReplaceTempView("clickstream")
    lake.reviews().createOrReplaceTempView("reviews")


DEFAULT_SQL = """
SELECT t.status, p.category, count(*) AS orders, sum(t.total_amount) AS revenue
FROM transactions t JOIN products p ON t.product_id = p.product_id
GROUP BY t.status, p.category
"""


def run_sql(spark: SparkSession, root: str, query: str = DEFAULT_SQL,
            args: dict | None = None) -> DataFrame:
    """Ad-hoc Spark SQL over the lake's cleaned tables; typed and uncapped. Named
    parameters (``:name``) are bound from ``args``, never pasted into the text."""
    register_lake_views(spark, root)
    return spark.sql(query, args=args) if args else spark.sql(query)


DEFAULT_REPORT = ("weekly_category_revenue", """
SELECT date_trunc('week', t.transaction_date) AS week, p.category,
       sum(t.total_amount) AS revenue, count(*) AS orders
FROM transactions t JOIN products p ON t.product_id = p.product_id
WHERE t.status = 'completed'
GROUP BY 1, 2
""", "Completed revenue per week and category")


def save_named_report(spark: SparkSession, name: str, query: str, description: str = "") -> None:
    """Save a query under a name as a view whose comment carries the description."""
    if not name.isidentifier():
        raise ValueError(f"report name must be an identifier: {name!r}")
    comment = description.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} COMMENT '{comment}' AS {query}")


def named_report(spark: SparkSession, root: str, name: str = DEFAULT_REPORT[0],
                 query: str = DEFAULT_REPORT[1],
                 description: str = DEFAULT_REPORT[2]) -> DataFrame:
    register_lake_views(spark, root)
    save_named_report(spark, name, query, description)
    return spark.table(name)


# --- reprocessing, gate and refresh --------------------------------------------------

def rebuild_day(raw: DataFrame, day: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The cleaned rows whose chosen version falls on ``day``. Only ids with some raw
    row on that day can qualify, so only their raw rows are de-duplicated."""
    on_day = F.to_date(cleaning.parse_timestamp("transaction_date")) == date_lit(day)
    ids = raw.where(on_day).select("transaction_id").distinct()
    candidates = raw.join(ids, "transaction_id", "left_semi")
    clean = cleaning.clean_transactions(candidates, as_of)
    return clean.where(F.to_date("transaction_date") == date_lit(day))


def reprocess_day(spark: SparkSession, raw: DataFrame, target: str, day: str,
                  as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Overwrite only ``day``'s partition of the table at ``target``; a day that has no
    rows any more is left empty."""
    on = date.fromisoformat(day)
    files.write_partition(rebuild_day(raw, day, as_of), target,
                          {"year": on.year, "month": on.month, "day": on.day})
    return scan_range(read_processed(spark, target, CLEAN_SCHEMA), day, day,
                      REPROCESS_COLUMNS)


REPROCESS_COLUMNS = ("transaction_id", "customer_id", "product_id", "quantity", "price",
                     "total_amount", "transaction_date", "status", "revenue_category")


def reprocess_date(spark: SparkSession, root: str, day: str = "2025-02-15",
                   stored: str | None = None) -> DataFrame:
    """Rebuild one day of the table at ``stored``, or of a new one, from the raw rows."""
    return reprocess_day(spark, open_lake(spark, root).raw("transactions"), processed_table(spark, root, stored), day)


def log_notify(summary: dict) -> None:
    log.info("quality summary: %s", summary)


def quality_suite(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  notify: Callable[[dict], None] = log_notify) -> DataFrame:
    """Every check of the standard suite with its result; ``notify`` gets the summary."""
    lake = open_lake(spark, root, as_of)
    path = work_path(spark, "quality-results")
    quality.quality_suite(lake.transactions(), lake.products(), as_of).write.parquet(path)
    results = spark.read.parquet(path)
    notify(quality.quality_summary(results).first().asDict())
    return results


def quality_summary(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Total, passed and failed checks of the standard suite, success rate, all passed."""
    lake = open_lake(spark, root, as_of)
    return quality.quality_summary(quality.quality_suite(lake.transactions(), lake.products(), as_of))


def publish(spark: SparkSession, tx: DataFrame, products: DataFrame, curated: str,
            as_of: str = DEFAULT_AS_OF,
            notify: Callable[[dict], None] = log_notify) -> tuple[DataFrame, DataFrame]:
    """Run the suite; copy both datasets to the versioned folder ``curated`` only if every
    check passed, and hand the quality summary to ``notify``. Readers see both new tables or
    both old ones. Returns (per-dataset outcome, summary)."""
    results = quality.quality_suite(tx, products, as_of).persist()
    summary = quality.quality_summary(results)
    notify(summary.first().asDict())
    failed = {r["table_name"]: r["n"] for r in
              results.where(~F.col("passed")).groupBy("table_name")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    ok = not failed
    counts = {"transactions": 0, "products": 0}
    if ok:
        tables = VersionedTables(spark, curated)
        tables = tables.commit(replace={"transactions": [tables.stage("transactions", tx, DAY_PARTS)],
                                        "products": [tables.stage("products", products)]})
        counts = {name: tables.read(name).count() for name in counts}
    outcome = spark.createDataFrame(
        [(ds, ok, int(counts[ds]), int(failed.get(ds, 0))) for ds in ("transactions", "products")],
        "dataset string, published boolean, rows_published bigint, failed_checks bigint")
    results.unpersist()
    return outcome, summary


def publish_curated(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    tx_path = work_path(spark, "processed-transactions")
    tx = run_transaction_etl(spark, lake.raw("transactions"), tx_path, as_of).table
    pr_path = work_path(spark, "processed-products")
    files.write_partitioned(lake.products(), pr_path)
    outcome, _ = publish(spark, tx, spark.read.parquet(pr_path), work_path(spark, "curated"),
                         as_of)
    return outcome


def validate_landing(spark: SparkSession, landing_files: DataFrame, ledger: DataFrame,
                     verdict_path: str, ledger_path: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write one verdict per landing file and append the hashes of valid files to the
    ledger table at ``ledger_path`` (only hashes it does not hold yet)."""
    verdicts = landing.validate_files(landing_files, ledger)
    verdicts.write.mode("overwrite").parquet(verdict_path)
    stored = spark.read.parquet(verdict_path)
    landing.new_ledger_rows(stored, ledger, as_of_lit(as_of)).write.mode("append").parquet(
        ledger_path)
    return stored


def validate_files(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Verdicts for every landing file; the hashes of valid files are appended to a copy
    of the ledger kept with the verdicts."""
    lake = open_lake(spark, root, as_of)
    zone = work_path(spark, "landing-validation")
    lake.raw("file_ledger").write.mode("overwrite").parquet(f"{zone}/ledger")
    return validate_landing(spark, lake.raw("landing_files"), spark.read.parquet(f"{zone}/ledger"),
                            f"{zone}/verdicts", f"{zone}/ledger", as_of).select(
        *landing.VERDICT_COLUMNS)


def lake_refresh(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 zone: str | None = None) -> DataFrame:
    """Validate, clean all four datasets, check and publish, in order; a stage that
    fails stops the later ones. Returns one row per stage."""
    lake = open_lake(spark, root, as_of)
    zone = zone or work_path(spark, "lake")
    stages: list[tuple[str, int, int, str]] = []
    state = {"failed": False}

    def run(name, fn):
        if state["failed"]:
            stages.append((name, 0, 0, "skipped"))
            return None
        try:
            rows_in, rows_out, value = fn()
            stages.append((name, int(rows_in), int(rows_out), "ok"))
            return value
        except Exception:  # a failing stage stops the later ones
            log.exception("lake refresh: stage %s failed", name)
            state["failed"] = True
            stages.append((name, 0, 0, "failed"))
            return None

    def validate():
        ledger = lake.raw("file_ledger")
        ledger.write.mode("overwrite").parquet(f"{zone}/ledger")
        v = validate_landing(spark, lake.raw("landing_files"), spark.read.parquet(
            f"{zone}/ledger"), f"{zone}/verdicts", f"{zone}/ledger", as_of)
        return v.count(), v.where("valid").count(), v

    def etl():
        r = run_transaction_etl(spark, lake.raw("transactions"), f"{zone}/processed/transactions",
                                as_of)
        return r.counts["rows_read"], r.counts["rows_written"], r.table

    def conform(name, raw_name, fn, parts):
        def go():
            raw = lake.raw(raw_name)
            path = f"{zone}/processed/{name}"
            files.write_partitioned(fn(raw), path, parts)
            return raw.count(), spark.read.parquet(path).count(), spark.read.parquet(path)
        return go

    run("validate_files", validate)
    tx = run("transaction_etl", etl)
    products = run("conform_products", conform("products", "products",
                                                cleaning.conform_products, ()))
    run("conform_clickstream", conform("clickstream", "clickstream",
                                       cleaning.conform_clickstream,
                                       ("year", "month", "day", "hour")))
    run("conform_reviews", conform("reviews", "reviews", cleaning.conform_reviews,
                                   ("year", "month")))

    def check():
        res = quality.quality_suite(tx, products, as_of)
        res.write.mode("overwrite").parquet(f"{zone}/quality")
        stored = spark.read.parquet(f"{zone}/quality")
        return stored.count(), stored.where("passed").count(), stored

    checks = run("quality_suite", check)
    if state["failed"]:
        stages.append(("publish_curated", 0, 0, "skipped"))
    else:
        rows_in = tx.count() + products.count()
        if checks.where(~F.col("passed")).limit(1).count() > 0:
            stages.append(("publish_curated", rows_in, 0, "skipped"))
        else:
            outcome, _ = publish(spark, tx, products, f"{zone}/curated", as_of)
            published = outcome.agg(F.sum("rows_published")).first()[0] or 0
            stages.append(("publish_curated", rows_in, int(published), "ok"))
    return spark.createDataFrame(
        stages, "stage string, rows_in bigint, rows_out bigint, status string")
