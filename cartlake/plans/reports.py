"""Report jobs: each reads a lake snapshot folder and returns the report as a lazy
DataFrame. Signature ``(spark, root, **params)``; parameters default to the documented
values, with ``as_of`` standing in for the wall clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlake.functions.calendar import DEFAULT_AS_OF
from cartlake.operators import attribution, cleaning, clickstream, customers, demand, products, sales
from cartlake.plans.lake import open_lake
from cartlake.session import work_path


# --- sales ---------------------------------------------------------------------------

def daily_kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
               days: int = 90) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    return sales.daily_kpis(lake.transactions(), as_of, days)


def gross_daily_kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                     days: int = 30) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    return sales.gross_daily_kpis(lake.transactions(), as_of, days)


def daily_revenue(spark: SparkSession, root: str, year: int = 2025, month: int = 2) -> DataFrame:
    return sales.daily_revenue(open_lake(spark, root).transactions(), year, month)


def volume_trend(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 days: int = 7) -> DataFrame:
    return sales.volume_trend(open_lake(spark, root, as_of).transactions(), as_of, days)


def approx_customers(spark: SparkSession, root: str, rsd: float = 0.05) -> DataFrame:
    return sales.approx_customers(open_lake(spark, root).transactions(), rsd)


def profile_transactions(spark: SparkSession, root: str) -> DataFrame:
    return sales.profile_transactions(open_lake(spark, root).transactions())


def revenue_trend(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  days: int = 30) -> DataFrame:
    return sales.revenue_trend(open_lake(spark, root, as_of).transactions(), as_of, days)


def detect_anomalies(spark: SparkSession, root: str, days: int = 30, z: float = 3.0) -> DataFrame:
    daily = sales.daily_series(open_lake(spark, root).transactions())
    return sales.detect_anomalies(daily, days=days, z=z)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return sales.late_arrivals(open_lake(spark, root).raw("transactions"))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_restatements(open_lake(spark, root).raw("transactions"))


def attribute_orders(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    lake = open_lake(spark, root)
    return attribution.attribute_orders(lake.transactions(), lake.raw("clickstream"), days)


def current_kpis(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 days: int = 7) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    return sales.current_kpis(lake.transactions(), lake.raw("clickstream"), as_of, days)


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned transactions per status, as the transaction ETL reports them."""
    return sales.status_distribution(open_lake(spark, root).transactions())


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sum, mean, min and max of cleaned totals over every status."""
    return sales.revenue_summary(open_lake(spark, root).transactions())


def etl_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.etl_row_counts(open_lake(spark, root).raw("transactions"))


def quarantine_rows(spark: SparkSession, root: str, dead_letter: str | None = None) -> DataFrame:
    """Write the raw transaction rows the cleaning filter rejects, with their reasons, to
    a dead-letter table and return it; the kept rows are what cleaning continues with."""
    target = dead_letter or work_path(spark, "dead-letter-transactions")
    cleaning.quarantine_rows(open_lake(spark, root).raw("transactions")) \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def recover_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.recover_rows(open_lake(spark, root).raw("transactions"))


# --- customers -----------------------------------------------------------------------

def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_metrics(open_lake(spark, root).transactions())


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_segments(customer_metrics(spark, root))


def customer_ltv(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_ltv(customer_metrics(spark, root))


def customer_churn(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_churn(open_lake(spark, root, as_of).transactions(), as_of)


def customer_cohorts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return customers.customer_cohorts(open_lake(spark, root, as_of).transactions(), as_of)


def top_customers(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return customers.top_customers(open_lake(spark, root).transactions(), n)


def ltv_tiers(spark: SparkSession, root: str) -> DataFrame:
    return customers.ltv_tiers(open_lake(spark, root).transactions())


# --- products and reviews ------------------------------------------------------------

def top_products(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30,
                 n: int = 20) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    return products.top_products(lake.transactions(), lake.raw("products"), as_of, days, n)


def top_product_names(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      days: int = 30, n: int = 20) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    return products.top_product_names(lake.transactions(), lake.raw("products"), as_of, days, n)


def top_rated_products(spark: SparkSession, root: str, year: int = 2025, month: int = 3,
                       n: int = 20) -> DataFrame:
    lake = open_lake(spark, root)
    return products.top_rated_products(lake.raw("reviews"), lake.raw("products"), year, month, n)


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return products.category_summary(open_lake(spark, root).products())


def profile_products(spark: SparkSession, root: str) -> DataFrame:
    return products.profile_products(open_lake(spark, root).products())


def profile_reviews(spark: SparkSession, root: str) -> DataFrame:
    return products.profile_reviews(open_lake(spark, root).reviews())


def enrich_products(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                    days: int = 30) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    return products.enrich_products(lake.products(), lake.transactions(), as_of, days)


def price_history(spark: SparkSession, root: str) -> DataFrame:
    return products.price_history(open_lake(spark, root).transactions())


def forecast_demand(spark: SparkSession, root: str, as_of: str = "2025-03-02 00:00:00") -> DataFrame:
    """The 30 days after ``as_of``; the default leaves them in the lake, to compare with."""
    lake = open_lake(spark, root, as_of)
    return demand.forecast_demand(lake.transactions(), lake.products(), as_of)


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return products.revenue_by_category(lake.transactions(), lake.products())


def return_rates(spark: SparkSession, root: str, by: str = "category") -> DataFrame:
    lake = open_lake(spark, root)
    return products.return_rates(lake.transactions(), lake.products(), by)


def top_products_by_category(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    lake = open_lake(spark, root)
    return products.top_products_by_category(lake.transactions(), lake.products(), n)


def product_performance(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                        days: int = 30) -> DataFrame:
    lake = open_lake(spark, root, as_of)
    return products.product_performance(lake.clickstream(), lake.transactions(),
                                        lake.products(), lake.reviews(), as_of, days)


def merge_master(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return products.merge_master(lake.transactions(), lake.products(), lake.raw("clickstream"),
                                 lake.reviews())


def co_purchases(spark: SparkSession, root: str, min_support: int = 5) -> DataFrame:
    return products.co_purchases(open_lake(spark, root).transactions(), min_support)


def recommend_products(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return products.recommend_products(open_lake(spark, root).transactions(), n)


def review_terms(spark: SparkSession, root: str) -> DataFrame:
    lake = open_lake(spark, root)
    return products.review_terms(lake.reviews(), lake.products())


# --- clickstream ---------------------------------------------------------------------

def funnel_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                  days: int = 7) -> DataFrame:
    return clickstream.funnel_counts(open_lake(spark, root).raw("clickstream"), as_of, days)


def conversion_funnel(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                      days: int = 7) -> DataFrame:
    return clickstream.conversion_funnel(funnel_counts(spark, root, as_of, days))


def event_funnel_total(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       days: int = 7) -> DataFrame:
    return clickstream.event_funnel_total(open_lake(spark, root).raw("clickstream"), as_of, days)


def event_funnel_daily(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                       days: int = 7) -> DataFrame:
    return clickstream.event_funnel_daily(funnel_counts(spark, root, as_of, days))


def session_funnel_month(spark: SparkSession, root: str, year: int = 2025,
                         month: int = 2) -> DataFrame:
    return clickstream.session_funnel_month(open_lake(spark, root).raw("clickstream"), year, month)


def session_metrics(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.session_metrics(open_lake(spark, root).clickstream())


def search_conversion(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.search_conversion(open_lake(spark, root).raw("clickstream"))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.cart_abandonment(open_lake(spark, root).clickstream())


def clickstream_rollup(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return clickstream.clickstream_rollup(open_lake(spark, root).clickstream(), grain)


def sessionize(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    return clickstream.sessionize(open_lake(spark, root).clickstream(), gap_minutes * 60)


def approx_daily_visitors(spark: SparkSession, root: str, rsd: float = 0.05) -> DataFrame:
    return clickstream.approx_daily_visitors(open_lake(spark, root).raw("clickstream"), rsd)


def profile_clickstream(spark: SparkSession, root: str) -> DataFrame:
    return clickstream.profile_clickstream(open_lake(spark, root).raw("clickstream"))


def mask_pii(spark: SparkSession, root: str, salt: str = "retail") -> DataFrame:
    return cleaning.mask_pii(open_lake(spark, root).raw("clickstream"), salt)
