"""Report invariants and brute-force checks for operators that SQL does not state."""

import itertools
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cartlake.operators import clickstream, customers, products, quality
from cartlake.plans import reports

CLICK = ("session_id string, customer_id string, event_type string, page string, "
         "timestamp timestamp, device string, browser string, ip_address string, "
         "user_agent string")


def clicks(spark, rows):
    return spark.createDataFrame(
        [(s, c, e, p, t, "desktop", "Chrome", None, None) for s, c, e, p, t in rows], CLICK)


def test_conversion_funnel_counts_stages_independently(spark):
    t = datetime(2025, 3, 30, 12, 0)
    df = clicks(spark, [
        ("s1", None, "checkout_start", "/checkout", t),
        ("s1", None, "purchase", "/confirmation", t),
        ("s2", None, "purchase", "/confirmation", t),
        ("s3", None, "page_view", "/", t),
    ])
    row = clickstream.conversion_funnel(clickstream.funnel_counts(df)).first()
    assert row.checkout_to_purchase_rate == 200.0
    assert row.dropoff_after_checkout == -1
    assert row.cart_to_checkout_rate is None


def test_customer_tenure_counts_whole_days(spark):
    df = spark.createDataFrame(
        [("a", "c", datetime(2025, 1, 1, 23, 0), "completed", 10, 1),
         ("b", "c", datetime(2025, 1, 2, 1, 0), "completed", 10, 1)],
        "transaction_id string, customer_id string, transaction_date timestamp, status string, "
        "total_amount int, quantity int")
    df = df.withColumn("total_amount", F.col("total_amount").cast("decimal(21,2)"))
    assert customers.customer_metrics(df).first().customer_tenure_days == 0


def test_segment_revenue_sums_to_completed_revenue(spark, sf001):
    ltv = reports.customer_ltv(spark, sf001).agg(F.sum("total_segment_revenue")).first()[0]
    done = reports.profile_transactions(spark, sf001).first().completed_revenue
    assert ltv == done


def test_quality_checks_pass_fail_and_empty(spark):
    rows = [(str(i), None if i == 0 else "x") for i in range(100)]
    df = spark.createDataFrame(rows, "k string, v string")
    passed = quality.check_nulls(df, "t", ["v"], 0.01).first()
    assert passed.passed and passed.reason is None
    two = spark.createDataFrame(rows + [("x", None)], "k string, v string")
    assert not quality.check_nulls(two, "t", ["v"], 0.01).first().passed
    empty = spark.createDataFrame([], "k string, v string")
    assert quality.check_nulls(empty, "t", ["v"], 0.01).first().passed
    assert not quality.check_row_count(empty, "t", 1).first().passed
    dup = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "k string")
    assert quality.check_unique(dup, "t", ["k"]).first().observed == 1.0


def test_freshness_at_the_limit_and_without_dates(spark):
    df = spark.createDataFrame([(datetime(2025, 3, 30, 0, 0),)], "ts timestamp")
    assert quality.check_freshness(df, "t", "ts", 48, "2025-04-01 00:00:00").first().passed
    none = spark.createDataFrame([(None,)], "ts timestamp")
    assert not quality.check_freshness(none, "t", "ts", 48, "2025-04-01 00:00:00").first().passed


def test_sessionize_matches_a_brute_force_walk(spark, sf001):
    from cartlake.plans.lake import open_lake
    conformed = open_lake(spark, sf001).clickstream()
    got = clickstream.sessionize(conformed, 30 * 60, bucket_seconds=600)
    events = defaultdict(list)
    anon = defaultdict(list)
    for r in conformed.select("customer_id", "session_id", "timestamp").collect():
        (events[r.customer_id] if r.customer_id else anon[r.session_id]).append(
            (r.timestamp, r.session_id))
    expected = set()
    for cust, evs in events.items():
        evs.sort()
        start = prev = None
        count, sources = 0, set()
        for ts, sid in evs:
            if prev is not None and ts - prev > timedelta(minutes=30):
                expected.add((cust, start, prev, count, len(sources)))
                start, count, sources = None, 0, set()
            start = start or ts
            count += 1
            sources.add(sid)
            prev = ts
        expected.add((cust, start, prev, count, len(sources)))
    for sid, evs in anon.items():
        expected.add((None, min(evs)[0], max(evs)[0], len(evs), 1))
    actual = {(r.customer_id, r.session_start, r.session_end, r.event_count, r.source_sessions)
              for r in got.collect()}
    assert actual == expected
    assert got.select("derived_session_id").distinct().count() == got.count()


def test_co_purchases_match_brute_force_pairs(spark):
    baskets = {"c1": ["a", "b", "c"], "c2": ["a", "b"], "c3": ["a", "b", "c"], "c4": ["c"],
               "c5": ["b", "c", "d"]}
    rows = [(f"{c}-{p}", c, p, "completed") for c, ps in baskets.items() for p in ps]
    rows.append(("x", "c1", "a", "completed"))  # the same product bought twice
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id string, "
                                     "product_id string, status string")
    got = {(r.product_a, r.product_b): (r.support, r.confidence, r.lift)
           for r in products.co_purchases(tx, min_support=2).collect()}
    cnt = defaultdict(int)
    both = defaultdict(int)
    for ps in baskets.values():
        for p in set(ps):
            cnt[p] += 1
        for a, b in itertools.permutations(sorted(set(ps)), 2):
            both[(a, b)] += 1
    n = len(baskets)
    expected = {k: (v, v / cnt[k[0]], (v / cnt[k[0]]) / (cnt[k[1]] / n))
                for k, v in both.items() if v >= 2}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k][0] == v[0]
        assert abs(got[k][1] - v[1]) < 1e-12 and abs(got[k][2] - v[2]) < 1e-12


def test_scorecard_flags_nulls_duplicates_and_orphans(spark):
    tx = spark.createDataFrame(
        [("t1", "c1", "p1", 1, 10, 10, datetime(2025, 3, 31, 12), "completed"),
         ("t1", None, "p9", 1, 10, 10, datetime(2025, 3, 31, 13), "pending")],
        "transaction_id string, customer_id string, product_id string, quantity int, "
        "price int, total_amount int, transaction_date timestamp, status string")
    products = spark.createDataFrame(
        [("p1", "A", "Books", "B", 1.0, 5, None, None, None, True)],
        "product_id string, name string, category string, brand string, price double, "
        "stock bigint, weight_kg double, rating double, review_count bigint, is_active boolean")
    clicks_df = clicks(spark, [("s1", None, "page_view", "/", datetime(2025, 3, 31, 23))])
    reviews = spark.createDataFrame(
        [("r1", "p1", "c1", 5, None, None, True, 0)],
        "review_id string, product_id string, customer_id string, rating int, "
        "review_text string, review_date date, verified_purchase boolean, helpful_votes int")
    rows = {(r.dataset, r.dimension, r.column): r for r in
            quality.quality_scorecard(tx, products, clicks_df, reviews).collect()}
    assert not rows[("transactions", "completeness", "customer_id")].passed
    assert rows[("transactions", "completeness", "customer_id")].observed == 0.5
    assert not rows[("transactions", "uniqueness", "transaction_id")].passed
    assert not rows[("transactions", "referential_integrity", "product_id")].passed
    assert not rows[("transactions", "validity", "status")].passed
    assert rows[("products", "completeness", "rating")].passed is False
    assert rows[("clickstream", "freshness", "timestamp")].passed
    assert not rows[("reviews", "completeness", "review_date")].passed


def test_customers_silent_for_long_are_at_risk(spark):
    from decimal import Decimal

    # made-up orders: (customer, day in January 2025, status)
    orders = [("weekly", 1, "completed"), ("weekly", 8, "completed"), ("weekly", 15, "completed"),
              ("monthly", 1, "completed"), ("monthly", 30, "completed"), ("monthly", 31, "returned"),
              ("still", 1, "completed"), ("still", 15, "completed"), ("still", 29, "completed"),
              ("once", 2, "completed"), ("once", 2, "completed"), ("once", 2, "completed")]
    tx = spark.createDataFrame([(c, f"2025-01-{d:02} 12:00:00", s, Decimal("10.00")) for c, d, s in orders],
                               "customer_id string, t string, status string, total_amount decimal(21,2)")
    tx = tx.select("*", F.to_timestamp("t").alias("transaction_date"))
    got = customers.customer_churn(tx, "2025-02-12 12:00:00").drop("last_purchase").collect()
    assert [tuple(r) for r in got] == [("weekly", 3, 168, 28, 4, Decimal("30.00"))]
    assert customers.customer_churn(tx.limit(0)).count() == 0
