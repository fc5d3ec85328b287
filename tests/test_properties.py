"""Properties: cleaning equals a plain reading of its rules on generated dirty rows;
results do not depend on partitioning; row counts add up; streams equal batch."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartlake.operators import cleaning
from cartlake.plans import reports
from cartlake.plans.lake import open_lake
from cartlake.streaming import jobs

RAW = ("transaction_id string, customer_id string, product_id string, quantity string, "
       "price string, total_amount string, transaction_date string, status string, "
       "source_file string")

# Made-up raw values, dirty on purpose: bad numbers, odd dates, padded statuses.
QUANTITIES = ["1", "2", "5", "0", "-1", "2.7", "3.0", "x", None]
PRICES = ["10.00", "9.99", "0.00", "-5.00", "abc", "$12.50", "100.5", None]
TOTALS = ["10.00", "20.01", "20.02", "0.01", "", None, "19.99", "50.00"]
DATES = ["2025-01-15 10:00:00", "2025-01-15 09:59:59", "2025-01-16 00:00:00", "2025-01-15",
         "2025-01-15T10:00:00", None]
STATUSES = ["completed", " Completed ", "COMPLETED", "returned", "refunded ", "pending", None]

row = st.tuples(st.sampled_from(["t1", "t2", "t3", None]), st.sampled_from(["c1", "c2", None]),
                st.sampled_from(["p1", "p2", None]), st.sampled_from(QUANTITIES),
                st.sampled_from(PRICES), st.sampled_from(TOTALS), st.sampled_from(DATES),
                st.sampled_from(STATUSES))


def _dec(text, places=2):
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite():
        return None
    return value.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def _qty(text):
    v = _dec(text, 6)
    return None if v is None else int(v)


def _date(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and len(text) == 19 else None
    except ValueError:
        return None


def python_clean(rows):
    """The cleaning rules, read plainly: parse, repair, filter, keep the least row per id."""
    kept = []
    for tid, cid, pid, q, p, t, d, s in rows:
        q, p, t, d = _qty(q), _dec(p), _dec(t), _date(d)
        s = s.strip(" ").lower() if s is not None else None
        expected = q * p if q is not None and p is not None else None
        if t is None or (expected is not None and abs(t - expected) > Decimal("0.01")):
            t = expected
        if None in (q, p, t, tid, cid, pid) or q <= 0 or p <= 0 or t <= 0:
            continue
        kept.append((tid, cid, pid, q, p, t, d, s))

    def key(r):
        tid, cid, pid, q, p, t, d, s = r
        return tuple((v is None, v if v is not None else 0) for v in (d, cid, pid, q, p, s, t))

    best = {}
    for r in kept:
        if r[0] not in best or key(r) < key(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=lambda r: r[0])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=12))
def test_cleaning_equals_its_rules(spark, rows):
    df = spark.createDataFrame([r + ("raw/transactions/date=2025-01-15/a.csv",) for r in rows], RAW)
    got = sorted(
        (tuple(r) for r in cleaning.clean_transactions(df).select(
            "transaction_id", "customer_id", "product_id", "quantity", "price", "total_amount",
            "transaction_date", "status").collect()),
        key=lambda r: r[0])
    assert got == python_clean(rows)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = sorted(map(tuple, reports.daily_kpis(spark, sf001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = sorted(map(tuple, reports.daily_kpis(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_read_equals_rejected_plus_duplicates_plus_written(spark, sf001):
    c = reports.etl_row_counts(spark, sf001).first()
    assert c.rows_read == c.rows_rejected + c.duplicates_removed + c.rows_written
    assert c.rows_written == open_lake(spark, sf001).transactions().count()
    assert c.rows_rejected == reports.quarantine_rows(spark, sf001).count()


def test_stream_sessions_equal_batch_sessions(spark, sf0001):
    streamed = jobs.stream_sessions(spark, sf0001)
    batch = jobs.gap_sessions(open_lake(spark, sf0001).raw("clickstream"))
    assert sorted(map(tuple, streamed.collect()), key=str) == \
        sorted(map(tuple, batch.collect()), key=str)
