"""Customer value reports. One shuffle on customer_id builds the per-customer metrics;
every later report aggregates that small per-customer table, never the fact rows.
A hot account (a third of all rows) is absorbed by the map-side partial aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.calendar import DEFAULT_AS_OF, as_of_lit
from cartlake.functions.metrics import avg_double, pct

MONEY = "decimal(38,2)"

# (label, inclusive lower bound of lifetime_value), highest first.
VALUE_SEGMENTS = (("VIP", 1000), ("High Value", 500), ("Medium Value", 100))
VALUE_SEGMENT_DEFAULT = "Low Value"
# (label, inclusive lower bound of total_orders), highest first.
FREQUENCY_SEGMENTS = (("Frequent", 10), ("Regular", 5), ("Occasional", 2))
FREQUENCY_SEGMENT_DEFAULT = "One-time"
# Completed-value tiers for ltv_tiers.
LTV_TIERS = (("High", 1000), ("Medium", 500))
LTV_TIER_DEFAULT = "Low"


def _band(c: Column, bands, default: str) -> Column:
    expr = None
    for label, lower in bands:
        expr = F.when(c >= lower, label) if expr is None else expr.when(c >= lower, label)
    return expr.otherwise(default)


def customer_metrics(tx: DataFrame) -> DataFrame:
    """Lifetime metrics per customer: dates and orders over every status, value over
    completed rows only (returns are left out, not subtracted)."""
    done = F.col("status") == "completed"
    m = tx.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(done).alias("completed_orders"),
        F.count_if(F.col("status") == "returned").alias("returned_orders"),
        F.coalesce(F.sum(F.when(done, F.col("total_amount"))), F.lit(0)).cast(MONEY)
        .alias("lifetime_value"),
        avg_double(F.when(done, F.col("total_amount"))).alias("avg_order_value"),
        F.coalesce(F.sum(F.when(done, F.col("quantity"))), F.lit(0)).cast("long")
        .alias("total_items_purchased"),
    )
    return m.select(
        "customer_id", "first_purchase_date", "last_purchase_date", "total_orders",
        F.timestamp_diff("DAY", "first_purchase_date", "last_purchase_date")
        .cast("long").alias("customer_tenure_days"),
        "completed_orders", "returned_orders", "lifetime_value", "avg_order_value",
        "total_items_purchased",
    )


def with_segments(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns({
        "customer_segment": _band(F.col("lifetime_value"), VALUE_SEGMENTS,
                                  VALUE_SEGMENT_DEFAULT),
        "purchase_frequency_segment": _band(F.col("total_orders"), FREQUENCY_SEGMENTS,
                                            FREQUENCY_SEGMENT_DEFAULT),
        "return_rate_pct": pct("returned_orders", "total_orders"),
    })


def customer_segments(metrics: DataFrame) -> DataFrame:
    return with_segments(metrics).select(
        "customer_id", "lifetime_value", "total_orders", "returned_orders",
        "customer_segment", "purchase_frequency_segment", "return_rate_pct",
    )


def _mean_rounded(c: Column, places: int) -> Column:
    x = c.cast("decimal(20,6)")  # leaves the quotient enough decimals to be rounded only once
    return F.round(F.sum(x) / F.count(x), places).cast("double")


def customer_ltv(metrics: DataFrame) -> DataFrame:
    """Summary per (value segment, frequency segment); unweighted means over customers."""
    seg = with_segments(metrics)
    return (
        seg.groupBy("customer_segment", "purchase_frequency_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            _mean_rounded(F.col("lifetime_value"), 2).alias("avg_ltv"),
            _mean_rounded(F.col("total_orders"), 1).alias("avg_orders"),
            F.round(F.avg("avg_order_value").cast("decimal(38,12)"), 2).cast("double")
            .alias("avg_order_value"),
            _mean_rounded(F.col("customer_tenure_days"), 0).alias("avg_tenure_days"),
            _mean_rounded(F.col("return_rate_pct"), 2).alias("avg_return_rate_pct"),
            F.sum("lifetime_value").cast(MONEY).alias("total_segment_revenue"),
        )
        .orderBy(F.desc("total_segment_revenue"), "customer_segment",
                 "purchase_frequency_segment")
    )


def _completed_per_customer(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("status") == "completed").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(MONEY).alias("value"),
        avg_double("total_amount").alias("order_value"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
    )


def top_customers(tx: DataFrame, n: int = 100) -> DataFrame:
    """Top n customers by completed spend (a bounded top-k: TakeOrderedAndProject)."""
    per = _completed_per_customer(tx)
    return per.select(
        "customer_id",
        F.col("orders").alias("total_orders"),
        F.col("value").alias("lifetime_value"),
        F.col("order_value").alias("avg_order_value"),
        "first_purchase", "last_purchase",
    ).orderBy(F.desc("lifetime_value"), "customer_id").limit(n)


def ltv_tiers(tx: DataFrame) -> DataFrame:
    per = _completed_per_customer(tx).withColumn(
        "tier", _band(F.col("value"), LTV_TIERS, LTV_TIER_DEFAULT)
    )
    return (
        per.groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            _mean_rounded(F.col("value"), 2).alias("avg_ltv"),
            _mean_rounded(F.col("orders"), 2).alias("avg_orders"),
            F.round(F.avg("order_value").cast("decimal(38,12)"), 2).cast("double")
            .alias("avg_order_value"),
        )
        .orderBy(F.desc("avg_ltv"), "tier")
    )


def customer_cohorts(tx: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Weekly retention: customers grouped by the week of their first completed purchase, and
    how many of them buy in each later week. Weeks start on Monday. Facts shuffle once, as
    one row per customer and week."""
    weekly = (tx.where((F.col("status") == "completed") & (F.col("transaction_date") < as_of_lit(as_of)))
              .groupBy("customer_id", F.trunc("transaction_date", "week").alias("week"))
              .agg(F.sum("total_amount").alias("spent")))
    first = F.min("week").over(Window.partitionBy("customer_id"))
    cohorts = (weekly.withColumn("cohort_week", first)
               .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
               .agg(F.count("*").alias("active_customers"), F.sum("spent").cast(MONEY).alias("revenue")))
    # every customer of a cohort buys in its week 0
    size = F.max(F.when(F.col("weeks_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_week", "weeks_since", "cohort_size", "active_customers",
        pct("active_customers", "cohort_size").alias("retention_pct"), "revenue")


def customer_churn(tx: DataFrame, as_of: str = DEFAULT_AS_OF, min_orders: int = 3, factor: int = 3) -> DataFrame:
    """Customers who have been silent for more than ``factor`` times their usual gap between
    completed orders, with what they spent in the last year. The usual gap is the mean one;
    customers with fewer than ``min_orders`` orders, or all at one time, have none.
    ``missed_orders`` is the number of usual gaps since the last order."""
    before, now = F.col("transaction_date") < as_of_lit(as_of), F.unix_seconds(as_of_lit(as_of))
    last_year = F.col("transaction_date") >= as_of_lit(as_of) - F.expr("INTERVAL 365 DAYS")
    per = tx.where((F.col("status") == "completed") & before).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last_purchase"),
        F.coalesce(F.sum(F.when(last_year, F.col("total_amount"))), F.lit(0)).cast(MONEY).alias("revenue_at_stake"))
    silent, active = now - F.unix_seconds("last_purchase"), F.unix_seconds("last_purchase") - F.unix_seconds("first")
    gaps = F.col("orders") - 1
    return per.where((F.col("orders") >= min_orders) & (active > 0) & (silent * gaps > active * factor)).select(
        "customer_id", "orders", "last_purchase",
        F.call_function("div", active, gaps * 3600).alias("usual_gap_hours"),
        F.call_function("div", silent, F.lit(86400)).alias("days_silent"),
        F.call_function("div", silent * gaps, active).alias("missed_orders"), "revenue_at_stake")
