"""Sales reports over the cleaned transaction table (one row per transaction_id).

Because the cleaned table holds each transaction_id once, "orders" (distinct
transaction_id) is a plain conditional count; only customers and products need
distinct counts. Lookbacks filter the event timestamp and, when the table carries its
partition columns, the equivalent partition predicate, so a stored table is pruned to
the days in range.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.calendar import (
    DEFAULT_AS_OF,
    as_of_date,
    as_of_lit,
    date_lit,
    lookback_start,
    shift,
)
from cartlake.functions.metrics import avg_double, pct, ratio_pct
from cartlake.functions.parsing import parse_timestamp
from cartlake.operators.cleaning import filter_valid, parse_transactions, repair_totals

MONEY = "decimal(38,2)"


def completed() -> Column:
    return F.col("status") == "completed"


def since(df: DataFrame, start: str, ts: str = "transaction_date") -> DataFrame:
    """Rows with ts >= start (UTC text); adds a partition predicate when year, month and
    day are columns, which prunes a stored day-partitioned table."""
    out = df.where(F.col(ts) >= F.lit(start).cast("timestamp"))
    if {"year", "month", "day"} <= set(df.columns):
        out = out.where(F.make_date("year", "month", "day") >= date_lit(start[:10]))
    return out


def between_dates(df: DataFrame, start: str, end: str, ts: str = "transaction_date") -> DataFrame:
    """Rows with start <= ts < end (UTC text), with the partition predicate as above."""
    out = df.where((F.col(ts) >= F.lit(start).cast("timestamp"))
                   & (F.col(ts) < F.lit(end).cast("timestamp")))
    if {"year", "month", "day"} <= set(df.columns):
        d = F.make_date("year", "month", "day")
        out = out.where((d >= date_lit(start[:10])) & (d <= date_lit(end[:10])))
    return out


def lookback(df: DataFrame, as_of: str, days: int, ts: str = "transaction_date") -> DataFrame:
    """From midnight of (date of as_of - days) on, with no upper bound."""
    return since(df, lookback_start(as_of, days), ts)


def _sum_money(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def daily_kpis(tx: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Sixteen order, customer and revenue metrics per UTC day.

    Each order counts towards its customer and its product. Those are summed up per day
    first, so that distinct customers and products become plain counts: two rows per order
    before the map-side aggregate, where three distinct counts would make four."""
    done, by_customer = completed(), F.col("of.kind") == "customer"
    amount, hour = F.when(done, F.col("total_amount")), F.col("transaction_hour")
    category = F.col("revenue_category")
    counts = {
        "total_orders": F.lit(True), "completed_orders": done,
        "returned_orders": F.col("status") == "returned", "refunded_orders": F.col("status") == "refunded",
        "weekend_orders": F.col("is_weekend"), "business_hours_orders": hour.between(9, 17),
        "high_value_orders": category == "high", "medium_value_orders": category == "medium",
        "low_value_orders": category == "low", "amounts": amount.isNotNull(),
    }
    of = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")) for kind in ("customer", "product")])
    per_id = (
        lookback(tx, as_of, days)
        .select("*", F.explode(of).alias("of"))
        .groupBy(F.to_date("transaction_date").alias("date"), "of")
        .agg(*[F.count_if(by_customer & rule).alias(name) for name, rule in counts.items()],
             F.sum(F.when(by_customer, amount)).alias("amount"),
             F.sum(F.when(by_customer & done, F.col("quantity"))).alias("units"))
    )
    known = F.col("of.id").isNotNull()
    daily = per_id.groupBy("date").agg(
        *[F.sum(name).alias(name) for name in counts],
        F.count_if(known & by_customer).alias("unique_customers"),
        F.count_if(known & by_customer & (F.col("completed_orders") > 0)).alias("paying_customers"),
        F.count_if(known & ~by_customer).alias("unique_products_sold"),
        _sum_money("amount").alias("revenue"),
        (F.sum("amount").cast("double") / F.sum("amounts")).alias("avg_order_value"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units_sold"),
    )
    return daily.select(
        "date", "total_orders", "completed_orders", "returned_orders", "refunded_orders",
        "unique_customers", "paying_customers", "revenue", "avg_order_value", "units_sold",
        "unique_products_sold",
        pct("returned_orders", "total_orders").alias("return_rate_pct"),
        "weekend_orders", "business_hours_orders", "high_value_orders",
        "medium_value_orders", "low_value_orders",
    ).orderBy(F.desc("date"))


def gross_daily_kpis(tx: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Daily orders, customers and revenue over every status."""
    daily = (
        lookback(tx, as_of, days)
        .groupBy(F.to_date("transaction_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("total_amount").cast(MONEY).alias("revenue"),
            avg_double("total_amount").alias("avg_order_value"),
            F.sum("quantity").cast("long").alias("units"),
            F.count_if(F.col("status") == "returned").alias("returns"),
        )
    )
    return daily.select(
        "date", "orders", "customers", "revenue", "avg_order_value", "units", "returns",
        pct("returns", "orders").alias("return_rate_pct"),
    ).orderBy(F.desc("date"))


def daily_revenue(tx: DataFrame, year: int = 2025, month: int = 2) -> DataFrame:
    """Completed transactions and revenue per day of one month (partition-pruned)."""
    return (
        tx.where((F.col("year") == year) & (F.col("month") == month) & completed())
        .groupBy(F.to_date("transaction_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("transactions"),
             F.sum("total_amount").cast(MONEY).alias("revenue"))
        .orderBy(F.desc("date"))
    )


def volume_trend(tx: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    return (
        lookback(tx, as_of, days)
        .groupBy(F.to_date("transaction_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("row_count"),
             F.count_distinct("customer_id").alias("unique_customers"))
        .orderBy("date")
    )


def approx_customers(tx: DataFrame, rsd: float = 0.05) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers; a fixed-size sketch per partition."""
    return tx.agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def status_distribution(tx: DataFrame) -> DataFrame:
    return tx.groupBy("status").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"))


def revenue_summary(tx: DataFrame) -> DataFrame:
    """Sum, mean, min and max of totals over all statuses (nulls on an empty table)."""
    return tx.agg(
        F.sum("total_amount").cast(MONEY).alias("total_revenue"),
        avg_double("total_amount").alias("avg_transaction_value"),
        F.min("total_amount").alias("min_transaction"),
        F.max("total_amount").alias("max_transaction"),
    )


def profile_transactions(tx: DataFrame) -> DataFrame:
    return tx.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("total_amount").cast(MONEY).alias("gross_revenue"),
        _sum_money(F.when(completed(), F.col("total_amount"))).alias("completed_revenue"),
        avg_double("total_amount").alias("avg_order_value"),
    )


def revenue_trend(tx: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Gap-filled daily completed revenue with change, 7-day moving mean and running total.

    The calendar has ``days`` rows, so the ordered windows run over a bounded series,
    never over fact rows."""
    end = as_of_date(as_of)
    first = end - timedelta(days=days)
    spark = tx.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(date_lit(str(first)), date_lit(str(end - timedelta(days=1)))))
        .alias("date")
    )
    daily = (
        between_dates(tx.where(completed()), f"{first} 00:00:00", f"{end} 00:00:00")
        .groupBy(F.to_date("transaction_date").alias("date"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    series = calendar.join(daily, "date", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY)
    )
    w = Window.orderBy("date")
    return series.select(
        "date",
        "revenue",
        (F.col("revenue") - F.lag("revenue").over(w)).cast(MONEY).alias("change"),
        (F.sum("revenue").over(w.rowsBetween(-6, 0)).cast("double")
         / F.count("revenue").over(w.rowsBetween(-6, 0))).alias("moving_avg_7"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(MONEY)
        .alias("running_total"),
    ).orderBy("date")


ANOMALY_METRICS = ("revenue", "total_orders", "unique_customers")


def daily_series(tx: DataFrame) -> DataFrame:
    """daily_kpis' revenue, orders and customers for every dated row (no lookback)."""
    return (
        tx.where(F.col("transaction_date").isNotNull())
        .groupBy(F.to_date("transaction_date").alias("date"))
        .agg(
            _sum_money(F.when(completed(), F.col("total_amount"))).alias("revenue"),
            F.count(F.lit(1)).alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def detect_anomalies(daily: DataFrame, metrics=ANOMALY_METRICS, days: int = 30,
                     z: float = 3.0) -> DataFrame:
    """Flag (metric, date) values more than ``z`` sample standard deviations from the mean
    of the same metric over the preceding ``days`` calendar days (missing days absent).

    Values are summed as whole cents, so the mean and variance come from exact sums:
    var = (n * sum(x^2) - sum(x)^2) / (n (n - 1)); only the final division and square
    root are floating point."""
    cents = "decimal(38,0)"
    long = daily.select(
        "date",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), (F.col(m) * 100).cast(cents).alias("c"))
            for m in metrics
        ])).alias("mv"),
    ).select("mv.metric", "date", "mv.c")
    w = Window.partitionBy("metric").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    stats = long.select(
        "metric", "date", "c",
        F.sum("c").over(w).alias("_s1"),
        F.sum(F.col("c") * F.col("c")).over(w).alias("_s2"),
        F.count("c").over(w).alias("_n"),
    )
    n = F.col("_n")
    mean = F.col("_s1").cast("double") / n / 100.0
    var_num = (n.cast(cents) * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double")
    std = F.sqrt(var_num / (n * (n - 1))) / 100.0
    value = F.col("c").cast("double") / 100.0
    ok = (n >= 2) & (var_num != 0)
    zcol = F.when(ok, (value - mean) / std)
    return stats.select(
        "metric", "date", value.alias("value"),
        F.when(n >= 1, mean).alias("baseline_mean"),
        F.when(n >= 2, std).alias("baseline_std"),
        zcol.alias("z"),
        F.when(ok, F.abs(zcol) > z).alias("is_anomaly"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per landing date: rows, unparsed dates, rows for earlier event dates and how late."""
    landing = F.regexp_extract("source_file", r"date=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    event = F.to_date(parse_timestamp("transaction_date"))
    rows = raw.select(landing.alias("landing_date"), event.alias("event_date"))
    late = F.col("event_date") < F.col("landing_date")
    return rows.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_date").isNull()).alias("unparsed_rows"),
        F.count_if(late).alias("late_rows"),
        F.coalesce(F.max(F.when(late, F.datediff("landing_date", "event_date"))), F.lit(0))
        .cast("int").alias("max_days_late"),
        F.count_distinct("event_date").alias("partitions_touched"),
    )


def revenue_restatements(raw: DataFrame) -> DataFrame:
    """Completed revenue per day as first reported, from what had landed by the end of that day,
    and as it is now.

    A transaction counts on the day of its least valid row. So, as of day d, it counts on d if
    one of its rows of that day had landed and none of an earlier day. One aggregate per
    transaction and day answers both, however often a row was sent again."""
    landing = F.regexp_extract("source_file", r"date=(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    valid = (raw.withColumn("landed", landing).transform(parse_transactions).transform(repair_totals).transform(filter_valid)
             .withColumn("date", F.to_date("transaction_date")))
    # the order in which cleaning picks a row; only dates and statuses can be null, and go last
    row = F.struct("transaction_date", "customer_id", "product_id", "quantity", "price",
                   F.col("status").isNull().alias("no_status"), "status", "total_amount")
    days = valid.where("date is not null").groupBy("transaction_id", "date").agg(
        F.min(row).alias("now"), F.min(F.when(F.col("landed") <= F.col("date"), row)).alias("first"), F.min("landed").alias("landed"))
    earlier = Window.partitionBy("transaction_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns({"is_least": F.count("*").over(earlier) == 0, "landed_before": F.min("landed").over(earlier)})
    first = F.col("landed_before").isNull() | (F.col("landed_before") > F.col("date"))

    def revenue(row: str, counts: Column) -> Column:
        return F.when(counts & (F.col(f"{row}.status") == "completed"), F.col(f"{row}.total_amount"))

    daily = (days.select("date", revenue("first", first).alias("first"), revenue("now", F.col("is_least")).alias("now"))
             .where("first is not null or now is not null").groupBy("date")
             .agg(_sum_money(F.col("first")).alias("first_revenue"), _sum_money(F.col("now")).alias("revenue")))
    change = (F.col("revenue") - F.col("first_revenue")).cast(MONEY)
    return daily.select("date", "first_revenue", "revenue", change.alias("change"), ratio_pct(change, "first_revenue").alias("change_pct"))


CURRENT_KPI_METRICS = ("revenue", "orders", "avg_order_value", "conversion_rate")


def current_kpis(tx: DataFrame, clicks: DataFrame, as_of: str = DEFAULT_AS_OF,
                 days: int = 7) -> DataFrame:
    """Headline metrics for [as_of - days, as_of) against the preceding equal period."""
    start_prev, start_cur = shift(as_of, days=-2 * days), shift(as_of, days=-days)
    end = shift(as_of)
    cur_start = F.lit(start_cur).cast("timestamp")

    def period(ts: str) -> Column:
        return F.when(F.col(ts) >= cur_start, "current").otherwise("previous")

    sales = (
        between_dates(tx.where(completed()), start_prev, end)
        .groupBy(period("transaction_date").alias("period"))
        .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    sessions = (
        clicks.where((F.col("timestamp") >= F.lit(start_prev).cast("timestamp"))
                     & (F.col("timestamp") < as_of_lit(as_of)))
        .groupBy(period("timestamp").alias("period"), "session_id")
        .agg(F.max(F.col("event_type") == "purchase").alias("bought"))
        .groupBy("period")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("bought").alias("buying"))
    )
    periods = (
        tx.sparkSession.createDataFrame([("current",), ("previous",)], "period string")
        .join(sales, "period", "left")
        .join(sessions, "period", "left")
        .select(
            "period",
            F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"),
            F.coalesce("orders", F.lit(0)).cast("double").alias("orders"),
            (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
            (F.col("buying") * F.lit(100.0) / F.col("sessions")).alias("conversion_rate"),
        )
    )
    long = periods.select(
        "period",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
            for m in CURRENT_KPI_METRICS
        ])).alias("mv"),
    ).select("mv.metric", "period", "mv.value")
    wide = long.groupBy("metric").agg(
        F.first(F.when(F.col("period") == "current", F.col("value")), True).alias("cur"),
        F.first(F.when(F.col("period") == "previous", F.col("value")), True).alias("prev"),
    )
    return wide.select(
        "metric",
        F.col("cur").alias("current"),
        F.col("prev").alias("previous"),
        F.when(F.col("prev") != 0, ratio_pct(F.col("cur") - F.col("prev"), F.col("prev")))
        .alias("change_pct"),
    )
