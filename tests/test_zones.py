"""Tables that change together: loading files, publishing reports, erasing customers."""

import json
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from cartlake.operators.landing import validate_files
from cartlake.plans import etl, zones
from cartlake.session import work_path
from cartlake.sources.versions import VersionedTables

LEDGER = "file_hash string, original_path string, recorded_at timestamp"


def _files(spark, contents):
    return spark.createDataFrame(
        [(path, datetime(2025, 1, 1), len(text.encode()), bytearray(text.encode())) for path, text in contents.items()],
        "path string, modification_time timestamp, length long, content binary")


def test_readers_see_all_old_or_all_new_tables(spark):
    tables = VersionedTables(spark, work_path(spark, "test-versions"))
    assert tables.names() == [] and tables.read("a") is None
    old = tables.commit(replace={n: [tables.stage(n, spark.range(2))] for n in "ab"})
    half = old.stage("a", spark.range(5))  # a writer that stops before its commit
    assert VersionedTables(spark, tables.root).read("a").count() == 2
    new = old.commit(replace={"a": [half]}, append={"b": [old.stage("b", spark.range(1))]})
    assert [new.read(n).count() for n in "ab"] == [5, 3]
    assert [old.read(n).count() for n in "ab"] == [2, 2]
    with pytest.raises(Py4JJavaError):  # another writer was first
        old.commit(replace={"a": [half]})
    assert VersionedTables(spark, tables.root).version == 2


def test_files_are_loaded_once_by_header_name(spark):
    header = "transaction_id,customer_id,product_id,quantity,price,total_amount,transaction_date,status"
    click = {"session_id": "s", "customer_id": None, "event_type": "search", "page": "/", "device": "mobile",
             "timestamp": "2025-03-01T10:00:00.5"}
    lines = [json.dumps(click | {"session_id": f"s{i}"}) for i in range(120)]
    lines[110] = "{'session_id': 's'}"
    lines[111] = '{"session_id": "only"}'
    contents = {
        "raw/transactions/one.csv": f'{header}\nt1,c1,p1,1,2.50,2.50,2025-01-01 00:00:00," a, ""b""\nc "\n\nt2,,p2,1,1,1,x,ok\nt3,short\n',
        "raw/transactions/two.csv": "status,extra," + header.removesuffix(",status") + "\r\nok,e,t4,c4,p4,1,1.00,1.00,2025-01-02 00:00:00\r\n",
        "raw/transactions/copy.csv": "",
        "raw/clickstream/c.json": "\n".join(lines[:50]) + "\n\n" + "\n".join(lines[50:]) + "\n",
        "raw/other/x.csv": "a\n1\n",
    }
    zone, no_files = work_path(spark, "test-loaded"), spark.createDataFrame([], LEDGER)
    tables = zones.load_files(spark, _files(spark, contents), no_files, zone)
    rows = {r.transaction_id: r for r in tables.read("transactions").collect()}
    assert set(rows) == {"t1", "t2", "t4"}
    assert rows["t1"].status == ' a, "b"\nc ' and rows["t2"].customer_id is None and rows["t2"].record_number == 2
    assert rows["t4"].status == "ok" and rows["t4"].source_file == "raw/transactions/two.csv"
    clicks = tables.read("clickstream")
    assert clicks.count() == 118 and clicks.agg(F.max("timestamp")).first()[0] == datetime(2025, 3, 1, 10, 0, 0, 500000)
    bad = {(r.path, r.record_number) for r in tables.read("malformed_records").collect()}
    assert bad == {("raw/transactions/one.csv", 3), ("raw/clickstream/c.json", 111), ("raw/clickstream/c.json", 112)}

    again = zones.load_files(spark, _files(spark, contents), no_files, zone)
    assert again.version == tables.version
    more = contents | {"raw/transactions/three.csv": f"{header}\nt5,c,p,1,1,1,2025-01-03 00:00:00,ok\n"}
    assert zones.load_files(spark, _files(spark, more), no_files, zone).read("transactions").count() == 4


def test_loaded_records_are_those_counted(spark, sf001):
    files, ledger = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("landing_files", "file_ledger"))
    counted = {r.path: r.row_count for r in validate_files(files, ledger).where("valid").collect()}
    zone = work_path(spark, "test-loaded")
    loaded = zones.load_landing(spark, sf001, zone)
    got = {r.path: r["count"] for r in loaded.groupBy("path").count().collect()}
    for row in VersionedTables(spark, zone).read("malformed_records").groupBy("path").count().collect():
        got[row.path] = got.get(row.path, 0) + row["count"]
    assert got == {path: n for path, n in counted.items() if n}
    assert sorted(zones.load_landing(spark, sf001, zone).collect()) == sorted(loaded.collect())


def test_cleaning_jobs_read_loaded_tables(spark, sf001):
    zone = work_path(spark, "test-loaded")
    loaded = zones.load_landing(spark, sf001, zone)
    spark.conf.set("cartlake.loadedZone", zone)
    try:
        ids = {r.transaction_id for r in etl.transaction_etl(spark, sf001).collect()}
        reviews = etl.conform_reviews(spark, sf001)
        products = etl.conform_products(spark, sf001).count()
        clicks = etl.conform_clickstream(spark, sf001).count()
    finally:
        spark.conf.unset("cartlake.loadedZone")
    keys = {name: {r.record_id for r in loaded.where(F.col("dataset") == name).collect()}
            for name in ("transactions", "reviews", "products")}
    assert ids and ids <= keys["transactions"]
    assert reviews.count() == len(keys["reviews"]) and reviews.where("rating is not null").count() > 0
    assert products == len(keys["products"]) and clicks > 0


def test_dashboard_keeps_former_reports_when_one_fails(spark, sf0001, monkeypatch):
    zone = work_path(spark, "test-dashboard")
    first = {r.report: r.row_count for r in zones.refresh_dashboard(spark, sf0001, zone=zone).collect()}
    assert set(first) == set(zones.DASHBOARD) and first["current_kpis"] > 0

    def fails(spark, root, as_of):
        raise ValueError("no report")

    monkeypatch.setitem(zones.DASHBOARD, "current_kpis", fails)
    with pytest.raises(ValueError):
        zones.refresh_dashboard(spark, sf0001, "2025-02-01 00:00:00", zone)
    kept = VersionedTables(spark, zone)
    assert kept.version == 1 and {n: kept.read(n).count() for n in kept.names()} == first


def test_erasing_customers(spark, sf001):
    zone = work_path(spark, "test-erased")
    counts = {r.table_name: r for r in zones.erase_customers(spark, sf001, zone=zone).collect()}
    for name, row in counts.items():
        before = spark.read.parquet(f"{sf001}/{name}.parquet")
        erased = before.customer_id.isin(*zones.ERASED_BY_DEFAULT)
        if name == "clickstream":
            sessions = [r[0] for r in before.where(erased).select("session_id").distinct().collect()]
            erased = F.coalesce(erased, F.lit(False)) | (before.customer_id.isNull() & before.session_id.isin(sessions))
        kept = before.where(~F.coalesce(erased, F.lit(False)))
        stored = VersionedTables(spark, zone).read(name)
        assert row.rows_before == before.count() and row.rows_kept == kept.count() == row.rows_before - row.rows_erased
        assert stored.columns == before.columns and stored.exceptAll(kept).isEmpty()
    assert all(r.rows_erased == 0 for r in zones.erase_customers(spark, sf001, zone=zone).collect())


def test_erasing_writes_only_files_with_erased_rows(spark):
    path = work_path(spark, "test-reviews")
    for i in range(3):
        spark.createDataFrame([(f"c{i}", i), (None, i), (None, i)], "customer_id string, n int").coalesce(1) \
            .write.mode("append").parquet(path)
    tables = VersionedTables(spark, work_path(spark, "test-erased"))
    row = zones.erase_rows(tables, {"reviews": spark.read.parquet(path)}, ["c1", "nobody"]).first()
    assert tuple(row) == ("reviews", 9, 1, 8)
    stored = VersionedTables(spark, tables.root).paths("reviews")
    assert len([p for p in stored if "test-reviews" in p]) == 2 and len(stored) == 3
    nothing = zones.erase_rows(VersionedTables(spark, tables.root), {"reviews": spark.read.parquet(path).limit(0)}, ["c1"])
    assert tuple(nothing.first()) == ("reviews", 0, 0, 0)
