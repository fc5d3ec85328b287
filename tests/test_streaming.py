"""Streams equal batch on closed windows, also after a restart from the checkpoint."""

import time

from pyspark.sql import functions as F

from cartlake.contracts import CLICKSTREAM
from cartlake.operators import clickstream
from cartlake.plans.lake import open_lake
from cartlake.session import work_path
from cartlake.streaming import jobs


def test_stream_transactions_ids_equal_batch_ids_with_dates(spark, sf0001):
    out = work_path(spark, "test-stream-tx")
    streamed = jobs.stream_transactions(spark, sf0001, out=out)
    batch = open_lake(spark, sf0001).transactions().where(F.col("transaction_date").isNotNull())
    assert streamed.count() == streamed.select("transaction_id").distinct().count()
    assert {r[0] for r in streamed.select("transaction_id").collect()} == \
        {r[0] for r in batch.select("transaction_id").collect()}
    # A restart from the same checkpoint finds nothing new and re-emits nothing.
    again = jobs.stream_transactions(spark, sf0001, out=out)
    assert again.count() == streamed.count()


def test_stream_funnel_equals_batch_funnel_over_every_day(spark, sf0001):
    streamed = jobs.stream_funnel(spark, sf0001)
    batch = clickstream.funnel_counts_all(open_lake(spark, sf0001).raw("clickstream")).select(
        streamed.columns)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_stream_kpis_cover_every_window_once(spark, sf0001):
    kpis = jobs.stream_kpis(spark, sf0001)
    assert kpis.count() == kpis.select("window_start").distinct().count()
    rows = jobs.stream_transactions(spark, sf0001)
    assert kpis.agg(F.sum("orders")).first()[0] == rows.count()


def test_stream_kpis_equal_batch_windows_over_the_same_rows(spark, sf0001):
    streamed = sorted(map(tuple, jobs.stream_kpis(spark, sf0001, size="1 day").collect()))
    rows = jobs.stream_transactions(spark, sf0001)
    batch = sorted(map(tuple, jobs.window_kpis(rows, "1 day").collect()))
    assert streamed == batch


def test_stream_kpis_on_a_driver_east_of_utc(spark, sf0001, monkeypatch):
    rows = jobs.stream_transactions(spark, sf0001).count()
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        assert jobs.stream_kpis(spark, sf0001).agg(F.sum("orders")).first()[0] == rows
    finally:
        monkeypatch.undo()
        time.tzset()


def test_streams_read_tables_of_several_files(spark, sf0001):
    root = work_path(spark, "test-many-files")
    for table in ("transactions", "clickstream"):
        (spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3)
         .write.parquet(f"{root}/{table}.parquet"))
    for stream in (jobs.stream_transactions, jobs.stream_kpis):
        assert stream(spark, root).count() == stream(spark, sf0001).count() > 0
    clicks = jobs.table_stream(spark, root, "clickstream", CLICKSTREAM.schema)
    jobs.run_to_sink(clicks, f"{root}/out", f"{root}/checkpoint")
    assert spark.read.schema(CLICKSTREAM.schema).parquet(f"{root}/out").count() == \
        spark.read.parquet(f"{sf0001}/clickstream.parquet").count()


def _land_clicks(spark, folder, events):
    """One more file of made-up events ``(customer, time, type)`` in a landing folder."""
    rows = [(customer, f"s-{customer}", time, kind) for customer, time, kind in events]
    (spark.createDataFrame(rows, "customer_id string, session_id string, timestamp string, event_type string")
     .withColumn("timestamp", F.to_timestamp("timestamp")).coalesce(1).write.mode("append").parquet(folder))


def _session_rows(spark, folder):
    return sorted((r.session_key, r.start, r.event_count, r.has_purchase) for r in spark.read.parquet(folder).select(
        "session_key", F.date_format("session_start", "dd HH:mm").alias("start"), "event_count", "has_purchase").collect())


def test_sessions_span_batches_late_rows_and_a_restart(spark):
    base = work_path(spark, "test-session-batches")
    landing, out = f"{base}/landing", f"{base}/sessions"

    def run():
        clicks = (spark.readStream.schema("customer_id string, session_id string, timestamp timestamp, event_type string")
                  .option("maxFilesPerTrigger", 1).parquet(landing).withWatermark("timestamp", "1 hour"))
        with jobs.sessions_merged_early(spark):
            jobs.run_to_sink(jobs.gap_sessions(clicks), out, f"{base}/checkpoint")

    # the first session grows in the second batch; its late row is within the hour
    _land_clicks(spark, landing, [("a", "2025-01-01 10:00:00", "page_view"), ("a", "2025-01-01 10:20:00", "page_view"),
                                  ("b", "2025-01-01 10:30:00", "page_view")])
    _land_clicks(spark, landing, [("a", "2025-01-01 10:45:00", "purchase"), ("b", "2025-01-01 10:05:00", "page_view")])
    run()
    assert _session_rows(spark, out) == []
    # the watermark passes both sessions; a stays open on the next day
    _land_clicks(spark, landing, [("a", "2025-01-02 09:00:00", "page_view")])
    run()
    closed = [("a", "01 10:00", 3, True), ("b", "01 10:05", 2, False)]
    assert _session_rows(spark, out) == closed
    # after a restart a row a day late changes nothing that was emitted, and the open session goes on
    _land_clicks(spark, landing, [("b", "2025-01-01 10:40:00", "purchase"), ("a", "2025-01-02 09:10:00", "page_view")])
    _land_clicks(spark, landing, [("b", "2025-01-03 00:00:00", "page_view")])
    run()
    assert _session_rows(spark, out) == sorted([*closed, ("a", "02 09:00", 2, False)])


def test_windows_and_transactions_over_several_batches(spark):
    base = work_path(spark, "test-window-batches")
    schema = "transaction_id string, total_amount decimal(10,2), quantity int, transaction_date timestamp"

    def land(*rows):
        (spark.createDataFrame([(i, 5, 1, t) for i, t in rows], "transaction_id string, total_amount int, quantity int, t string")
         .select("transaction_id", F.col("total_amount").cast("decimal(10,2)"), "quantity",
                 F.to_timestamp("t").alias("transaction_date")).coalesce(1).write.mode("append").parquet(f"{base}/in"))

    def run():
        tx = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
              .withWatermark("transaction_date", "1 hour"))
        jobs.run_to_sink(jobs.window_kpis(tx), f"{base}/out", f"{base}/checkpoint")
        return sorted(tuple(r) for r in spark.read.parquet(f"{base}/out").select(
            F.date_format("window_start", "HH:mm"), "orders", F.col("revenue").cast("int")).collect())

    land(("t1", "2025-01-01 10:10:00"), ("t2", "2025-01-01 11:10:00"))
    land(("t3", "2025-01-01 10:50:00"))
    assert run() == []
    land(("t4", "2025-01-01 12:30:00"))
    assert run() == [("10:00", 2, 10)]
    # too late for its closed window, which is not emitted again
    land(("t5", "2025-01-01 10:55:00"), ("t6", "2025-01-01 14:00:00"))
    assert run() == [("10:00", 2, 10), ("11:00", 1, 5), ("12:00", 1, 5)]


def test_merge_moves_an_id_out_of_a_day_that_becomes_empty(spark):
    from datetime import datetime
    from decimal import Decimal

    from cartlake.session import work_path

    schema = ("transaction_id string, customer_id string, product_id string, quantity int, "
              "price decimal(10,2), total_amount decimal(21,2), transaction_date timestamp, "
              "status string, revenue_category string, year int, month int, day int")

    def row(tid, ts, status="completed"):
        return (tid, "c", "p", 1, Decimal("10.00"), Decimal("10.00"), ts, status, "low",
                ts.year, ts.month, ts.day)

    base = work_path(spark, "test-merge")
    table = f"{base}/table"
    first = spark.createDataFrame([row("x", datetime(2025, 1, 2, 10)),
                                   row("y", datetime(2025, 1, 3, 10))], schema)
    jobs.merge_batch(spark, first, table, f"{base}/s1")
    # the same id re-sent with an earlier date wins and leaves 2025-01-02 empty
    again = spark.createDataFrame([row("x", datetime(2025, 1, 1, 9))], schema)
    jobs.merge_batch(spark, again, table, f"{base}/s2")
    got = sorted((r.transaction_id, r.day) for r in spark.read.parquet(table).collect())
    assert got == [("x", 1), ("y", 3)]
    # replaying the batch changes nothing
    jobs.merge_batch(spark, again, table, f"{base}/s3")
    assert sorted((r.transaction_id, r.day) for r in spark.read.parquet(table).collect()) == got
