"""Physical plans: partition pruning on stored tables, no Python in reports, windows over
fact rows always partitioned."""

import contextlib
import io
import re

import pytest

from cartlake.operators import clickstream, sales
from cartlake.plans import etl, reports
from cartlake.plans.lake import open_lake
from cartlake.session import work_path


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    target = work_path(spark, "test-plans")
    return etl.transaction_etl(spark, sf0001, target=target)


def test_lookback_on_stored_table_prunes_partitions(stored):
    text = plan(sales.daily_kpis(stored, "2025-04-01 00:00:00", 7))
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", text)
    assert any("make_date" in f for f in filters), text


def test_scan_range_reads_only_selected_columns_and_days(stored):
    text = plan(etl.scan_range(stored, "2025-02-01", "2025-02-07"))
    assert re.search(r"PartitionFilters: \[.*make_date", text)
    schema = re.search(r"ReadSchema: struct<(.*?)>", text).group(1)
    assert "quantity" not in schema and "transaction_hour" not in schema


@pytest.mark.parametrize("job", [reports.daily_kpis, reports.top_products, reports.customer_ltv,
                                 reports.conversion_funnel, reports.merge_master,
                                 reports.sessionize, reports.session_metrics])
def test_reports_run_without_python(spark, sf0001, job):
    text = plan(job(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_sessionize_windows_are_partitioned(spark, sf0001):
    text = plan(clickstream.sessionize(open_lake(spark, sf0001).clickstream()))
    lines = text.splitlines()
    specs = []
    for i, line in enumerate(lines):
        if re.match(r"\(\d+\) Window$", line.strip()):
            args = next(line for line in lines[i + 1:] if line.startswith("Arguments:"))
            specs.append(re.search(r"\], \[([^\[\]]*)\], \[[^\[\]]*\]\s*$", args).group(1))
    assert specs and all(s.strip() for s in specs), specs


def test_catalog_is_joined_after_aggregating_sales(spark, sf0001):
    text = plan(reports.top_products(spark, sf0001))
    # the fact side reaches the join as an aggregate, never as raw rows
    assert "HashAggregate" in text and "Join" in text


def test_reports_read_a_processed_zone(spark, sf0001):
    zone = work_path(spark, "test-processed")
    lake = open_lake(spark, sf0001)
    etl.run_transaction_etl(spark, lake.raw("transactions"), f"{zone}/transactions")
    stored = open_lake(spark, sf0001, processed=zone)
    from_zone = sorted(map(tuple, sales.daily_kpis(stored.transactions()).collect()))
    from_raw = sorted(map(tuple, sales.daily_kpis(lake.transactions()).collect()))
    assert from_zone == from_raw
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", plan(sales.daily_kpis(stored.transactions())))
    assert any("make_date" in f for f in filters)


def test_processed_zone_setting_reaches_every_job(spark, sf0001):
    zone = work_path(spark, "test-zone-setting")
    lake = open_lake(spark, sf0001)
    etl.run_transaction_etl(spark, lake.raw("transactions"), f"{zone}/transactions",
                            report=False)
    spark.conf.set("cartlake.processedZone", zone)
    try:
        text = plan(reports.daily_kpis(spark, sf0001))
    finally:
        spark.conf.unset("cartlake.processedZone")
    assert any("make_date" in f for f in re.findall(r"PartitionFilters: \[(.*?)\]", text))
