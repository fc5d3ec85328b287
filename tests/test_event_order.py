"""Reports that depend on the order of events, and recommendations with one very large basket."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from collections import defaultdict
import random

from cartlake.operators import clickstream, customers, products

START = datetime(2025, 3, 1, 12)


def _clicks(spark, events):
    rows = [(session, kind, page, START + timedelta(seconds=at), device) for session, kind, page, at, device in events]
    return spark.createDataFrame(rows, "session_id string, event_type string, page string, timestamp timestamp, device string")


def test_removals_take_units_that_are_in_the_cart(spark):
    # made-up sessions of thousands of cart events, walked one by one
    rng = random.Random(3)
    events = [(f"s{rng.randrange(3)}", rng.choice(["add_to_cart", "remove_from_cart", "remove_from_cart"]),
               f"/product/{rng.randrange(4)}", rng.randrange(4000), "mobile") for _ in range(6000)]
    events = sorted(set(events), key=lambda e: (e[3], e[1]))
    stock, removed = defaultdict(int), defaultdict(int)
    for session, kind, page, *_ in events:
        if kind == "add_to_cart":
            stock[session, page] += 1
        elif stock[session, page]:
            stock[session, page] -= 1
            removed[session] += 1
    got = {r.session_id: r.removed for r in clickstream.removed_units(_clicks(spark, events)).collect()}
    assert got == dict(removed)


def test_only_later_steps_convert_a_search(spark):
    events = [("early", "product_view", "/p", 5, "m"), ("early", "search", "/a", 5, "m"),
              ("late", "search", "/a", 1, "m"), ("late", "purchase", "/c", 50_000, "m"),  # after midnight
              ("two", "search", "/a", 9, "m"), ("two", "product_view", "/p", 8, "m"), ("two", "search", "/b", 1, "m")]
    events += [("long", "search", f"/{i % 2}", i, "m") for i in range(3000)] + [("long", "product_view", "/p", 1, "m")]
    got = {r.search_page: tuple(r)[2:6] for r in clickstream.search_conversion(_clicks(spark, events + events)).collect()}
    assert got == {"/a": (3, 0, 1, 1), "/b": (1, 1, 0, 1), "/0": (1, 1, 0, 1), "/1": (1, 0, 0, 0), None: (4, 2, 1, 3)}


def test_cohort_revenue_is_that_of_all_purchases(spark, sf001):
    from cartlake.plans.lake import open_lake

    tx = open_lake(spark, sf001).transactions()
    rows = customers.customer_cohorts(tx).collect()
    assert all(r.retention_pct == 100 for r in rows if r.weeks_since == 0)
    assert sum(r.revenue for r in rows) == tx.where(
        "status = 'completed' and transaction_date < '2025-04-01'").agg({"total_amount": "sum"}).first()[0]


def test_recommendations_equal_brute_force(spark):
    rng = random.Random(4)
    baskets = {f"c{i}": {f"p{rng.randrange(40):02d}" for _ in range(rng.randrange(1, 9))} for i in range(60)}
    baskets["wholesale"] = {f"p{i:02d}" for i in range(38)}
    rows = [(c, p, "completed") for c, own in baskets.items() for p in own for _ in range(rng.randrange(1, 3))]
    buyers = defaultdict(set)
    for customer, own in baskets.items():
        for product in own:
            buyers[product].add(customer)
    expected = set()
    for customer, own in baskets.items():
        scores = {}
        for b in buyers.keys() - own:
            shares = [Decimal(len(buyers[a] & buyers[b])) / len(buyers[a]) for a in own if len(buyers[a] & buyers[b]) >= 3]
            if shares:
                scores[b] = float(sum(shares).quantize(Decimal("0.000001"), ROUND_HALF_UP))
        best = sorted(scores, key=lambda b: (-scores[b], b))[:4]
        expected |= {(customer, rank, b, scores[b]) for rank, b in enumerate(best, 1)}
    tx = spark.createDataFrame(rows, "customer_id string, product_id string, status string")
    assert {tuple(r) for r in products.recommend_products(tx, 4, 3).collect()} == expected
    lifts = {(r.product_a, r.product_b): r.lift for r in products.co_purchases(tx, 3).collect()}
    assert all(lift == lifts[b, a] for (a, b), lift in lifts.items())


def test_pairs_are_counted_in_parts(spark):
    import pandas as pd

    rows = pd.DataFrame({"customer_id": [f"c{i // 7:03d}" for i in range(700)], "idx": [(i * 13) % 31 for i in range(700)]}).drop_duplicates()
    batches = [rows[at:at + 10] for at in range(0, len(rows), 10)]
    counts = [pd.concat(list(products._pair_counts_in_partition(31, held_rows=held)(iter(batches))))
              .groupby(["a", "b"])["support"].sum() for held in (50, 10**6)]
    assert counts[0].equals(counts[1]) and len(counts[0]) > 100


def test_counting_pairs_of_many_products_takes_little_memory():
    import tracemalloc

    import pandas as pd

    # made-up baskets, one of them with every product
    rows = pd.DataFrame({"customer_id": ["all"] * 4000 + ["b"] * 3, "idx": [*range(4000), 1, 2, 3]})
    tracemalloc.start()
    pairs = sum(len(part) for part in products._pair_counts_in_partition(4000)(iter([rows])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == 4000 * 3999 // 2 and peak < 200e6


def test_recommendations_do_not_depend_on_how_products_are_dealt(spark):
    # made-up baskets
    rng = random.Random(5)
    rows = [(f"c{i:02d}", f"p{rng.randrange(30):02d}", "completed") for i in range(50) for _ in range(6)]
    tx = spark.createDataFrame(rows, "customer_id string, product_id string, status string")
    few, many = (sorted(map(tuple, products.recommend_products(tx, 3, 2, tiles=tiles, cells=cells).collect()))
                 for tiles, cells in ((1, 10 ** 6), (2, 100)))
    assert few == many and len(few) > 100
