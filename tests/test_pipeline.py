"""Whole jobs: the publish gate, the full refresh, ledger recording, approximate counts,
and landing-file verdicts against a plain-Python reading of the same bytes."""

import csv
import hashlib
import io
import json

from pyspark.sql import functions as F

from cartlake.operators import quality
from cartlake.plans import etl, reports
from cartlake.plans.lake import open_lake
from cartlake.session import work_path


def test_approximate_counts_stay_within_three_rsd(spark, sf001):
    lake = open_lake(spark, sf001)
    exact = lake.transactions().select(F.count_distinct("customer_id")).first()[0]
    got = reports.approx_customers(spark, sf001).first()
    assert abs(got.approx_customers - exact) <= 3 * 0.05 * exact
    assert got.exact_rows == lake.transactions().count()
    clicks = lake.raw("clickstream").withColumn("date", F.to_date("timestamp"))
    exact_daily = {r.date: r for r in clicks.groupBy("date").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("s"),
        F.count_distinct("customer_id").alias("c")).collect()}
    for r in reports.approx_daily_visitors(spark, sf001).collect():
        e = exact_daily[r.date]
        assert r.events == e.events
        assert abs(r.approx_sessions - e.s) <= 3 * 0.05 * e.s
        assert abs(r.approx_customers - e.c) <= 3 * 0.05 * e.c


def test_publish_gate_passes_and_blocks(spark, sf001):
    outcome = {r.dataset: r for r in etl.publish_curated(spark, sf001).collect()}
    tx_rows = open_lake(spark, sf001).transactions().count()
    assert outcome["transactions"].published and outcome["transactions"].rows_published == tx_rows
    assert outcome["products"].published
    lake = open_lake(spark, sf001)
    # A catalog with too few rows fails its row-count check, so neither dataset publishes.
    tiny = lake.products().limit(3)
    curated = work_path(spark, "test-curated")
    blocked, summary = etl.publish(spark, lake.transactions(), tiny, curated)
    rows = {r.dataset: r for r in blocked.collect()}
    assert not rows["transactions"].published and not rows["products"].published
    assert rows["products"].failed_checks >= 1 and rows["transactions"].rows_published == 0
    assert summary.first().all_passed is False


def test_quality_summary_of_no_checks(spark):
    empty = spark.createDataFrame([], quality.CHECK_SCHEMA)
    s = quality.quality_summary(empty).first()
    assert s.total_checks == 0 and s.success_rate == 0.0 and s.all_passed


def test_lake_refresh_stages_in_order_and_rerun(spark, sf0001):
    zone = work_path(spark, "test-refresh")
    first = [tuple(r) for r in etl.lake_refresh(spark, sf0001, zone=zone).collect()]
    assert [r[0] for r in first] == ["validate_files", "transaction_etl", "conform_products",
                                     "conform_clickstream", "conform_reviews", "quality_suite",
                                     "publish_curated"]
    assert all(r[3] in ("ok", "skipped") for r in first)
    assert first[5][1] == 13
    again = [tuple(r) for r in etl.lake_refresh(spark, sf0001, zone=zone).collect()]
    assert again == first
    # reports read from the refreshed processed zone equal the recomputed ones
    recomputed = sorted(map(tuple, reports.revenue_by_category(spark, sf0001).collect()), key=str)
    spark.conf.set("cartlake.processedZone", f"{zone}/processed")
    try:
        stored = sorted(map(tuple, reports.revenue_by_category(spark, sf0001).collect()), key=str)
        metrics = reports.session_metrics(spark, sf0001).count()
    finally:
        spark.conf.unset("cartlake.processedZone")
    assert stored == recomputed
    assert metrics == reports.session_metrics(spark, sf0001).count()


def _python_verdict(path, content, ledger, originals):
    """The rules of a file verdict, applied with the standard library."""
    names = {"transactions": "csv", "products": "json", "clickstream": "json", "reviews": "csv"}
    dataset = next((d for d in names if f"/{d}/" in path), None)
    if dataset is None:
        return dataset, False, None
    ext = path.rsplit(".", 1)[-1] if "." in path else None
    if ext != names[dataset]:
        return dataset, False, None
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return dataset, False, None
    from cartlake.contracts import DATASETS
    required = list(DATASETS[dataset].required)
    if names[dataset] == "csv":
        rows = list(csv.reader(io.StringIO(text, newline=""))) if text else []
        header = rows[0] if rows else None
        ok = bool(text) and header is not None and not (set(required) - set(header))
        count = sum(1 for r in rows[1:] if r)
    else:
        lines = text.strip().split("\n") if text else []
        ok = True
        for line in lines[:100]:
            if not line:
                continue
            try:
                rec = json.loads(line)
            except ValueError:
                ok = False
                break
            if not isinstance(rec, dict) or any(k not in rec for k in required):
                ok = False
                break
        count = sum(1 for line in lines if line)
    digest = hashlib.md5(content).hexdigest()
    dup = ledger.get(digest) or (originals[digest] if originals[digest] != path else None)
    return dataset, ok and dup is None, count if ok else None


def test_validate_files_matches_a_python_reading(spark, sf001):
    lake = open_lake(spark, sf001)
    files = lake.raw("landing_files").collect()
    ledger = {r.file_hash: r.original_path for r in lake.raw("file_ledger").collect()}
    originals = {}
    for f in sorted(files, key=lambda f: (f.modification_time, f.path)):
        originals.setdefault(hashlib.md5(bytes(f.content)).hexdigest(), f.path)
    got = {r.path: r for r in etl.validate_files(spark, sf001).collect()}
    assert len(got) == len(files)
    for f in files:
        dataset, valid, count = _python_verdict(f.path, bytes(f.content), ledger, originals)
        r = got[f.path]
        assert (r.dataset, r.valid) == (dataset, valid), f.path
        if valid:
            assert r.row_count == count, f.path


def test_discover_table_infers_and_registers(spark, sf001):
    tx = {r.column: r.data_type for r in etl.discover_table(spark, sf001, "transactions").collect()}
    assert {"transaction_id", "quantity", "transaction_date"} <= set(tx)
    assert spark.table("raw_transactions").columns[:3] == ["transaction_id", "customer_id",
                                                            "product_id"]
    products = {r.column for r in etl.discover_table(spark, sf001, "products").collect()}
    assert {"product_id", "price", "stock"} <= products


def test_named_report_and_run_sql_with_parameters(spark, sf0001):
    etl.register_lake_views(spark, sf0001)
    etl.save_named_report(spark, "completed_by_day",
                          "SELECT to_date(transaction_date) AS d, count(*) AS n FROM transactions "
                          "WHERE status = 'completed' GROUP BY 1", "it's the daily count")
    total = spark.table("completed_by_day").agg(F.sum("n")).first()[0]
    direct = etl.run_sql(spark, sf0001, "SELECT count(*) FROM transactions WHERE status = :s",
                         args={"s": "completed"}).first()[0]
    assert total == direct


def test_reprocessing_one_day_leaves_other_partitions_untouched(spark, sf0001):
    import os
    zone = work_path(spark, "test-reprocess")
    lake = open_lake(spark, sf0001)
    etl.run_transaction_etl(spark, lake.raw("transactions"), zone, report=False)

    def listing():
        out = {}
        for folder, _, names in os.walk(zone.replace("file:", "")):
            for n in names:
                if n.endswith(".parquet"):
                    p = os.path.join(folder, n)
                    with open(p, "rb") as f:
                        out[p] = hashlib.md5(f.read()).hexdigest()
        return out

    before = listing()
    rows = etl.reprocess_day(spark, lake.raw("transactions"), zone, "2025-02-15")
    after = listing()
    day = "year=2025/month=2/day=15"
    assert {p: h for p, h in before.items() if day not in p} == \
        {p: h for p, h in after.items() if day not in p}
    expected = lake.transactions().where(F.to_date("transaction_date") == "2025-02-15")
    assert sorted(r.transaction_id for r in rows.collect()) == \
        sorted(r.transaction_id for r in expected.collect())


def test_reprocessing_a_day_without_rows_empties_it(spark, sf0001):
    zone = work_path(spark, "test-emptied-day")
    raw = open_lake(spark, sf0001).raw("transactions")
    before = etl.run_transaction_etl(spark, raw, zone, report=False).counts["rows_written"]
    day = F.col("transaction_date").startswith("2025-02-15")
    gone = spark.read.parquet(zone).where(F.to_date("transaction_date") == "2025-02-15").count()
    assert gone > 0
    assert etl.reprocess_day(spark, raw.where(~day), zone, "2025-02-15").count() == 0
    assert spark.read.parquet(zone).count() == before - gone


def test_lake_refresh_stops_after_a_failing_stage(spark, sf0001):
    import shutil
    import tempfile
    # a snapshot whose transactions table is missing
    partial = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("products", "clickstream", "reviews", "landing_files", "file_ledger", "lake_files"):
        shutil.copy(f"{sf0001}/{name}.parquet", f"{partial}/{name}.parquet")
    stages = [tuple(r) for r in etl.lake_refresh(spark, partial).collect()]
    status = {s[0]: s[3] for s in stages}
    assert status["validate_files"] == "ok" and status["transaction_etl"] == "failed"
    assert all(status[s] == "skipped" for s in ("conform_products", "conform_clickstream",
                                                  "conform_reviews", "quality_suite",
                                                  "publish_curated"))


def test_jobs_use_a_stored_table_instead_of_building_one(spark, sf0001, monkeypatch):
    stored = work_path(spark, "test-stored-transactions")
    rows = etl.transaction_etl(spark, sf0001, target=stored).count()
    expected = sorted(map(tuple, etl.scan_table(spark, sf0001).collect()))

    def never(*args, **kwargs):
        raise AssertionError("the stored table was there")

    monkeypatch.setattr(etl, "transaction_etl", never)
    assert sorted(map(tuple, etl.scan_table(spark, sf0001, stored=stored).collect())) == expected
    assert etl.refresh_partitions(spark, sf0001, stored=stored).agg({"row_count": "sum"}).first()[0] == rows
    etl.reprocess_date(spark, sf0001, stored=stored)
    assert etl.read_processed(spark, stored).count() == rows
