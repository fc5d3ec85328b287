"""Structured Streaming jobs.

Every stream writes to a file sink with a checkpoint, so a stopped job resumes where it
left off without re-emitting. Stateful steps use event-time watermarks: duplicates are
dropped within the watermark delay, windows and sessions are emitted once the
watermark passes their end (append mode).

A bounded input (a backfill run with ``availableNow``) never advances the watermark
past its last windows. :func:`close_bounded` then finalises exactly the keys the stream
has not emitted, with the same aggregation run as a batch over the same input, so the
stored result covers every key once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.contracts import CLICKSTREAM, RAW_TRANSACTIONS_SCHEMA
from cartlake.functions.calendar import DEFAULT_AS_OF
from cartlake.operators import cleaning
from cartlake.operators.clickstream import FUNNEL_STAGES
from cartlake.session import use_utc, work_path
from cartlake.sources.files import decoded_path, literal_path, read_csv_text, write_partition, write_partitioned

STREAM_TX_COLUMNS = ("transaction_id", "customer_id", "product_id", "quantity", "price",
                     "total_amount", "transaction_date", "status", "revenue_category")


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType,
                 max_files: int | None = None) -> DataFrame:
    """Stream one table of a folder, oldest files first, whether it is a single Parquet file
    or a folder of them."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # a stream takes a single file only by a pattern; this one matches just the table's name
    return reader.parquet(f"{literal_path(folder.rstrip('/'))}/{table}.parque[t]")


def run_to_sink(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                partition_by: Sequence[str] = ()) -> None:
    """Run a stream to a Parquet sink until its available input is consumed."""
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = writer.start(path)
    query.awaitTermination()


@contextmanager
def sessions_merged_early(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block merge a key's events into sessions before they are
    shuffled, so a customer with very many events sends few rows to one task. The
    session's own setting comes back afterwards."""
    name = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def close_bounded(spark: SparkSession, emitted_path: str, schema: T.StructType,
                  batch_result: DataFrame, key: Sequence[str]) -> DataFrame:
    """Emitted rows plus the batch rows for keys the stream has not emitted.

    Written as an outer join and a null test rather than an anti join: Catalyst pushes
    anti joins below an aggregate on its grouping keys, which for session windows would
    match emitted session starts against single events before sessions are merged."""
    emitted = spark.read.schema(schema).parquet(emitted_path)
    seen = emitted.select(*key).withColumn("_emitted", F.lit(True))
    rest = batch_result.join(seen, list(key), "left").where(F.col("_emitted").isNull())
    return emitted.unionByName(rest.select(*emitted.columns))


# --- transactions --------------------------------------------------------------------

def clean_transaction_stream(raw: DataFrame, delay: str = "30 days") -> DataFrame:
    """Cleaning as in the batch job; one row per transaction_id seen within ``delay`` of
    event time (rows with no parseable date have no event time and are dropped)."""
    typed = (
        raw.select("transaction_id", "customer_id", "product_id", "quantity", "price",
                   "total_amount", "transaction_date", "status")
        .transform(cleaning.parse_transactions)
        .transform(cleaning.repair_totals)
        .transform(cleaning.filter_valid)
        .where(F.col("transaction_date").isNotNull())
    )
    return (
        typed.withWatermark("transaction_date", delay)
        .dropDuplicatesWithinWatermark(["transaction_id"])
        .transform(cleaning.add_revenue_category)
        .select(*STREAM_TX_COLUMNS)
    )


def stream_transactions(spark: SparkSession, root: str, delay: str = "30 days",
                        out: str | None = None) -> DataFrame:
    use_utc(spark)
    out = out or work_path(spark, "stream-transactions")
    raw = table_stream(spark, root, "transactions", RAW_TRANSACTIONS_SCHEMA)
    run_to_sink(clean_transaction_stream(raw, delay), f"{out}/table", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/table").select(*STREAM_TX_COLUMNS)


KPI_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("orders", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
    T.StructField("units", T.LongType()),
])


def window_kpis(tx: DataFrame, size: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Orders, revenue and units per event-time window (batch or stream)."""
    w = F.window("transaction_date", size, slide or size)
    return tx.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "orders", "revenue", "units")


def stream_kpis(spark: SparkSession, root: str, size: str = "1 hour", slide: str | None = None,
                delay: str = "30 days") -> DataFrame:
    """Windows over the cleaned transaction stream, each emitted once when final."""
    use_utc(spark)
    base = work_path(spark, "stream-kpis")
    cleaned = stream_transactions(spark, root, delay, f"{base}/transactions")
    tx_stream = (spark.readStream.schema(cleaned.schema).parquet(f"{base}/transactions/table")
                 .withWatermark("transaction_date", delay))
    run_to_sink(window_kpis(tx_stream, size, slide), f"{base}/kpis", f"{base}/kpis-checkpoint")
    # Windows leave the stream in order of their end; an open window starts after the
    # last emitted end minus one window length, so older rows cannot belong to it. The time
    # travels as text, since Python would read it in the driver's own time zone.
    last_end = spark.read.schema(KPI_SCHEMA).parquet(f"{base}/kpis").agg(
        F.max("window_end").cast("string")).first()[0]
    open_rows = cleaned
    if last_end is not None:
        open_rows = cleaned.where(F.col("transaction_date") >= F.lit(last_end).cast("timestamp")
                                  - F.expr(f"INTERVAL {size}"))
    return close_bounded(spark, f"{base}/kpis", KPI_SCHEMA, window_kpis(open_rows, size, slide),
                         ["window_start"])


# --- clickstream ---------------------------------------------------------------------

def _stage_flags() -> list[Column]:
    return [F.max(F.col("event_type") == ev).alias(f"has_{stage}") for stage, ev, _ in
            FUNNEL_STAGES]


DAY_SESSION_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("session_id", T.StringType())]
    + [T.StructField(f"has_{stage}", T.BooleanType()) for stage, _, _ in FUNNEL_STAGES])


def day_sessions(clicks: DataFrame) -> DataFrame:
    """(UTC day, session) with the funnel stages reached that day (batch or stream)."""
    day = F.window("timestamp", "1 day")
    return clicks.groupBy(day.alias("d"), "session_id").agg(*_stage_flags()).select(
        F.to_date(F.col("d.start")).alias("date"), "session_id",
        *[f"has_{stage}" for stage, _, _ in FUNNEL_STAGES])


def funnel_from_day_sessions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date").agg(
        *[F.count_if(f"has_{stage}").alias(f"sessions_with_{stage}")
          for stage, _, _ in FUNNEL_STAGES])


def stream_funnel(spark: SparkSession, root: str, delay: str = "3 days") -> DataFrame:
    """Daily session funnel; a day's (day, session) rows are emitted once the watermark
    passes the day, so each day's counts are final when they appear."""
    use_utc(spark)
    base = work_path(spark, "stream-funnel")
    clicks = table_stream(spark, root, "clickstream", CLICKSTREAM.schema).withWatermark(
        "timestamp", delay)
    run_to_sink(day_sessions(clicks), f"{base}/day-sessions", f"{base}/checkpoint")
    emitted = spark.read.schema(DAY_SESSION_SCHEMA).parquet(f"{base}/day-sessions")
    # Days leave the stream in order, so only days after the last emitted one are open.
    last_day = emitted.agg(F.max("date")).first()[0]
    source = spark.read.schema(CLICKSTREAM.schema).parquet(f"{root}/clickstream.parquet")
    if last_day is not None:
        source = source.where(F.to_date("timestamp") > F.lit(str(last_day)).cast("date"))
    return funnel_from_day_sessions(emitted.unionByName(day_sessions(source)))


SESSION_SCHEMA = T.StructType([
    T.StructField("session_key", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("event_count", T.LongType()),
] + [T.StructField(f"has_{stage}", T.BooleanType()) for stage, _, _ in FUNNEL_STAGES])


def _session_key() -> Column:
    """Customers are sessionized across source sessions; anonymous events by session."""
    return F.coalesce(F.col("customer_id"), F.concat(F.lit("anon#"), F.col("session_id")))


def gap_sessions(clicks: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Sessions per customer (anonymous events per source session) split by ``gap``,
    with funnel stage flags (batch or stream)."""
    s = clicks.groupBy(_session_key().alias("session_key"),
                       F.session_window("timestamp", gap).alias("s")).agg(
        F.first("customer_id", ignorenulls=True).alias("customer_id"),
        F.count(F.lit(1)).alias("event_count"), *_stage_flags())
    return s.select("session_key", "customer_id", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_end"), "event_count",
                    *[f"has_{stage}" for stage, _, _ in FUNNEL_STAGES])


def stream_sessions(spark: SparkSession, root: str, gap: str = "30 minutes",
                    delay: str = "3 days") -> DataFrame:
    """Sessions emitted as they close (the watermark passes their end plus the gap)."""
    use_utc(spark)
    base = work_path(spark, "stream-sessions")
    clicks = table_stream(spark, root, "clickstream", CLICKSTREAM.schema).withWatermark(
        "timestamp", delay)
    with sessions_merged_early(spark):
        run_to_sink(gap_sessions(clicks, gap), f"{base}/sessions", f"{base}/checkpoint")
    # Emitted sessions are final and leave each key in time order, so only a key's events
    # after its last emitted session can form sessions still open: a tail as long as the
    # watermark delay, not the whole history.
    emitted = spark.read.schema(SESSION_SCHEMA).parquet(f"{base}/sessions")
    last_end = emitted.groupBy("session_key").agg(F.max("session_end").alias("_last_end"))
    source = spark.read.schema(CLICKSTREAM.schema).parquet(f"{root}/clickstream.parquet")
    tail = (source.withColumn("session_key", _session_key())
            .join(last_end, "session_key", "left")
            .where(F.col("_last_end").isNull() | (F.col("timestamp") >= F.col("_last_end")))
            .drop("session_key", "_last_end"))
    return close_bounded(spark, f"{base}/sessions", SESSION_SCHEMA, gap_sessions(tail, gap),
                         ["session_key", "session_start"])


# --- incremental ingest --------------------------------------------------------------

INGEST_COLUMNS = STREAM_TX_COLUMNS + ("year", "month", "day")
RAW_COLUMNS = tuple(f.name for f in RAW_TRANSACTIONS_SCHEMA.fields if f.name != "source_file")


def merge_batch(spark: SparkSession, batch_clean: DataFrame, table: str, staging: str) -> None:
    """Fold cleaned rows into the day-partitioned table at ``table`` so that each id keeps
    its least version by the cleaning order, across batches.

    The stored day partitions that hold any of the batch's ids are found from a narrow
    scan of (transaction_id, year, month, day); only those partitions and the batch's own
    are read in full. They are rebuilt (stored rows minus the batch's ids, plus the
    winners), staged, and then replace exactly those partitions, so re-running a batch
    changes nothing."""
    parts = ("year", "month", "day")
    batch = batch_clean.select(*INGEST_COLUMNS)
    if not _exists(spark, table):
        write_partitioned(cleaning.deduplicate(batch), table, parts)
        return
    stored = spark.read.parquet(table).select(*INGEST_COLUMNS)
    ids = batch.select("transaction_id").distinct()
    holding = (stored.select("transaction_id", *parts).join(ids, "transaction_id", "left_semi")
               .select(*parts))
    # one row per touched day: partition values only
    touched = {_partition_key(r) for r in holding.unionByName(batch.select(*parts))
               .distinct().collect()}
    key = F.concat_ws("-", *parts)
    local = stored.where(key.isin(sorted(touched)))
    old = local.join(ids, "transaction_id", "left_semi")
    winners = cleaning.deduplicate(batch.unionByName(old))
    keep = local.join(ids, "transaction_id", "left_anti")
    write_partitioned(keep.unionByName(winners), staging, parts)
    staged = spark.read.parquet(staging).select(*INGEST_COLUMNS)
    write_partitioned(staged, table, parts, dynamic=True)
    # Days whose last row moved to another date. They are emptied after that row is stored,
    # so a batch that stops in between and runs again finds both and keeps one.
    refilled = {_partition_key(r) for r in staged.select(*parts).distinct().collect()}
    for day in touched - refilled:
        values = day.split("-") if day else [None] * len(parts)
        write_partition(staged.limit(0), table, dict(zip(parts, values)))


def _partition_key(row) -> str:
    """The text ``concat_ws('-', year, month, day)`` gives for a partition ('' when the
    date is null)."""
    return "-".join(str(v) for v in row if v is not None)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def ingest_incremental(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       as_of: str = DEFAULT_AS_OF, ledger: str | None = None) -> DataFrame:
    """Clean newly landed transaction CSV files into the partitioned table at ``table``.

    Each micro-batch gives its new files a full verdict (routing, extension, UTF-8,
    header, duplicate bytes against the ``ledger`` table when one is named); rows of
    files that fail are not loaded. The rest are read by header name, whatever the order
    of their columns, cleaned and merged with :func:`merge_batch`, and the hashes of loaded files are appended to the ledger. The
    checkpoint records processed files, so a restart continues with the rest."""
    use_utc(spark)
    from cartlake.operators import landing as landing_checks

    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
    ledger_schema = "file_hash string, original_path string, recorded_at timestamp"
    reader = (spark.readStream.schema(text_schema).option("header", "true")
              .option("escape", '"').option("multiLine", "true")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(landing).withColumn("source_file", F.input_file_name())

    def process(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession
        paths = [decoded_path(r[0]) for r in batch.select("source_file").distinct().collect()]
        if not paths:
            return
        # Only the new files' names travel to the driver; their bytes are checked by tasks.
        files = (sess.read.format("binaryFile").load(paths)
                 .select(_local_path(F.col("path")).alias("path"),
                         F.col("modificationTime").alias("modification_time"),
                         "length", "content"))
        known = (sess.read.schema(ledger_schema).parquet(ledger)
                 if ledger and _exists(sess, ledger) else sess.createDataFrame([], ledger_schema))
        verdicts = landing_checks.validate_files(files, known).persist()
        good = [literal_path(r[0]) for r in verdicts.where("valid").select("path").collect()]
        rows = read_csv_text(sess, good, RAW_COLUMNS)
        clean = cleaning.clean_transactions(rows, as_of).select(*INGEST_COLUMNS)
        # merging reads the batch several times, the files are parsed and cleaned once
        staging = f"{checkpoint}-staging/batch-{batch_id}"
        clean.write.mode("overwrite").parquet(f"{staging}-rows")
        merge_batch(sess, sess.read.schema(clean.schema).parquet(f"{staging}-rows"), table, staging)
        if ledger:
            landing_checks.new_ledger_rows(verdicts, known, F.lit(as_of).cast("timestamp")) \
                .write.mode("append").parquet(ledger)
        verdicts.unpersist()

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(table).select(*INGEST_COLUMNS)


def _local_path(c: Column) -> Column:
    """'file:///a/b' and 'file:/a/b' -> '/a/b', so file names from different readers match."""
    return F.regexp_replace(c, r"^file:/+", "/")

