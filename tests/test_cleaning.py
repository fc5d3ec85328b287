"""Boundary cases of transaction cleaning, built as small in-memory tables."""

from decimal import Decimal

import pytest

from cartlake.operators import cleaning, sales
from cartlake.plans import checks, reports

RAW = ("transaction_id string, customer_id string, product_id string, quantity string, "
       "price string, total_amount string, transaction_date string, status string, "
       "source_file string")


def raw(spark, rows):
    full = [r + (None,) * (8 - len(r)) + ("raw/transactions/date=2025-01-15/a.csv",)
            for r in rows]
    return spark.createDataFrame(full, RAW)


def test_dates_that_do_not_match_the_pattern_are_kept_as_null(spark):
    df = raw(spark, [
        ("t1", "c", "p", "1", "10.00", "10.00", "2025-01-15", "completed"),
        ("t2", "c", "p", "1", "10.00", "10.00", "2025-01-15T10:00:00", "completed"),
    ])
    out = {r.transaction_id: r for r in cleaning.clean_transactions(df).collect()}
    assert out["t1"].transaction_date is None and out["t2"].transaction_date is None
    assert out["t1"].is_weekend is False and out["t1"].year is None


def test_quantities_truncate_and_bad_ones_are_dropped(spark):
    df = raw(spark, [
        ("a", "c", "p", "x", "10.00", None, "2025-01-15 10:00:00", "completed"),
        ("b", "c", "p", "0", "10.00", None, "2025-01-15 10:00:00", "completed"),
        ("c", "c", "p", "-1", "10.00", None, "2025-01-15 10:00:00", "completed"),
        ("d", "c", "p", "2.7", "10.00", None, "2025-01-15 10:00:00", "completed"),
        ("e", "c", "p", "3.0", "$12.50", None, "2025-01-15 10:00:00", "completed"),
    ])
    out = {r.transaction_id: r.quantity for r in cleaning.clean_transactions(df).collect()}
    assert out == {"d": 2}


def test_total_repair_uses_a_strict_tolerance(spark):
    df = raw(spark, [
        ("n", "c", "p", "2", "10.00", None, "2025-01-15 10:00:00", "completed"),
        ("a", "c", "p", "2", "10.00", "20.01", "2025-01-15 10:00:00", "completed"),
        ("b", "c", "p", "2", "10.00", "20.02", "2025-01-15 10:00:00", "completed"),
        ("m", "c", "p", "2", "10.00", "-5", "2025-01-15 10:00:00", "completed"),
    ])
    out = {r.transaction_id: r.total_amount for r in cleaning.clean_transactions(df).collect()}
    assert out == {"n": Decimal("20.00"), "a": Decimal("20.01"), "b": Decimal("20.00"),
                   "m": Decimal("20.00")}


def test_deduplication_happens_after_filtering(spark):
    df = raw(spark, [
        ("t", "c", "p", "x", "10.00", "10.00", "2025-01-14 10:00:00", "completed"),
        ("t", "c", "p", "1", "10.00", "10.00", "2025-01-15 10:00:00", " Completed "),
    ])
    rows = cleaning.clean_transactions(df).collect()
    assert len(rows) == 1 and rows[0].quantity == 1 and rows[0].status == "completed"


def test_revenue_bands(spark):
    df = raw(spark, [(f"t{i}", "c", "p", "1", v, v, "2025-01-15 10:00:00", "completed")
                     for i, v in enumerate(["49.99", "50.00", "99.99", "100.00"])])
    out = {r.total_amount: r.revenue_category for r in cleaning.clean_transactions(df).collect()}
    assert [out[Decimal(v)] for v in ["49.99", "50.00", "99.99", "100.00"]] == \
        ["low", "medium", "medium", "high"]


def test_quarantine_and_kept_rows_partition_the_input(spark):
    df = raw(spark, [
        ("a", "c", "p", "x", "10.00", None, "2025-01-15 10:00:00", "completed"),
        ("b", None, None, "1", "abc", None, None, None),
        ("c", "c", "p", "1", "10.00", "10.00", "2025-01-15", "completed"),
        ("c", "c", "p", "1", "10.00", "10.00", "2025-01-15", "completed"),
    ])
    bad = {r.transaction_id: r.reasons for r in cleaning.quarantine_rows(df).collect()}
    assert bad == {"a": ["bad_quantity", "bad_total"],
                   "b": ["bad_price", "bad_total", "missing_customer_id", "missing_product_id"]}
    assert cleaning.kept_rows(df).count() + len(bad) == df.count()
    counts = cleaning.etl_row_counts(df).first().asDict()
    assert counts == {"rows_read": 4, "rows_valid": 2, "rows_deduplicated": 1,
                      "rows_written": 1, "rows_rejected": 2, "duplicates_removed": 1}


def test_lookback_keeps_the_cutoff_midnight_and_future_rows(spark):
    df = raw(spark, [
        ("at", "c", "p", "1", "10.00", "10.00", "2025-03-02 00:00:00", "completed"),
        ("before", "c", "p", "1", "10.00", "10.00", "2025-03-01 23:59:59", "completed"),
        ("future", "c", "p", "1", "10.00", "10.00", "2025-06-01 00:00:00", "completed"),
    ])
    kept = sales.lookback(cleaning.clean_transactions(df), "2025-04-01 00:00:00", 30)
    assert sorted(r.transaction_id for r in kept.collect()) == ["at", "future"]


def test_daily_kpis_business_hours_and_refund_only_day(spark):
    df = raw(spark, [
        ("a", "c1", "p", "1", "10.00", "10.00", "2025-03-10 08:59:00", "completed"),
        ("b", "c2", "p", "1", "10.00", "10.00", "2025-03-10 09:00:00", "completed"),
        ("c", "c3", "p", "1", "10.00", "10.00", "2025-03-10 17:59:00", "returned"),
        ("d", "c4", "p", "1", "10.00", "10.00", "2025-03-10 18:00:00", "completed"),
        ("e", "c5", "p", "1", "10.00", "10.00", "2025-03-11 12:00:00", "refunded"),
    ])
    out = {r.date.isoformat(): r for r in
           sales.daily_kpis(cleaning.clean_transactions(df), "2025-04-01 00:00:00").collect()}
    assert out["2025-03-10"].business_hours_orders == 2
    assert out["2025-03-10"].return_rate_pct == 25.0
    refunds = out["2025-03-11"]
    assert refunds.revenue == 0 and refunds.avg_order_value is None
    assert refunds.return_rate_pct == 0.0


def test_mask_pii(spark):
    df = spark.createDataFrame(
        [("s", "cust_1", "page_view", "/", None, "desktop", "Chrome", "10.1.2.3", "agent"),
         ("s", None, "page_view", "/", None, "desktop", "Chrome", "not-an-ip", None)],
        "session_id string, customer_id string, event_type string, page string, "
        "timestamp timestamp, device string, browser string, ip_address string, "
        "user_agent string")
    rows = cleaning.mask_pii(df, "salt").collect()
    import hashlib
    assert rows[0].customer_id == hashlib.sha256(b"saltcust_1").hexdigest()
    assert rows[0].ip_address == "10.1.2.0" and rows[0].user_agent is None
    assert rows[1].customer_id is None and rows[1].ip_address is None


def _conformed_events(spark, root):
    return cleaning.conform_clickstream(spark.read.parquet(f"{root}/clickstream.parquet"))


EVENT_JOBS = [
    _conformed_events,
    reports.clickstream_rollup,
    reports.session_metrics,
    checks.quality_scorecard,
]


@pytest.mark.parametrize("job", EVENT_JOBS)
def test_repeated_events_collapse_after_they_are_dealt(spark, sf0001, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    before_dealing = plan.split("REPARTITION_BY_COL", 1)[1].split("Scan parquet")[0]
    assert "HashAggregate" not in before_dealing


@pytest.mark.parametrize("job", EVENT_JOBS)
def test_tasks_that_compare_events_follow_their_number(spark, sf0001, job, monkeypatch):
    events = spark.read.parquet(f"{sf0001}/clickstream.parquet").count()
    before = sorted(map(str, job(spark, sf0001).collect()))
    monkeypatch.setattr(cleaning, "EVENTS_PER_TASK", 100)
    dealt = job(spark, sf0001)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    assert f", {-(-events // 100)}), REPARTITION_BY_NUM" in plan
    assert sorted(map(str, dealt.collect())) == before
