"""Clickstream reports: funnels, per-session metrics, period roll-ups and sessionizing.

Session-level facts are built with a two-level aggregate: first per (day or period,
session) with stage flags, then per day. That keeps distinct-session counts free of
``Expand`` and lets the map side collapse a long session before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.calendar import DEFAULT_AS_OF, date_lit, lookback_start, month_bounds
from cartlake.functions.metrics import pct
from cartlake.session import checkpoint_root

# Funnel stages: (stage name, event_type, name of the event-count column), in order.
FUNNEL_STAGES = (
    ("pageview", "page_view", "page_views"),
    ("product_view", "product_view", "product_views"),
    ("add_to_cart", "add_to_cart", "add_to_carts"),
    ("checkout", "checkout_start", "checkouts"),
    ("purchase", "purchase", "purchases"),
)
# Depth of each funnel event, for a session's deepest stage.
STAGE_DEPTH = {"page_view": 1, "product_view": 2, "add_to_cart": 3, "checkout_start": 4,
               "purchase": 5}
PRODUCT_PAGE = r"^/product/([^/?#]+)"


def _event(name: str) -> Column:
    return F.col("event_type") == name


def since(clicks: DataFrame, start: str) -> DataFrame:
    out = clicks.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if {"year", "month", "day"} <= set(clicks.columns):
        out = out.where(F.make_date("year", "month", "day") >= date_lit(start[:10]))
    return out


def session_stage_counts(clicks: DataFrame, period: Column) -> DataFrame:
    """One row per (period, session) with the number of events at each stage."""
    return clicks.groupBy(period.alias("period"), "session_id").agg(
        *[F.count_if(_event(ev)).alias(f"n_{stage}") for stage, ev, _ in FUNNEL_STAGES]
    )


def funnel_counts(clicks: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Per UTC day: sessions reaching each stage and events per stage (repeats count)."""
    recent = since(clicks, lookback_start(as_of, days))
    return funnel_counts_all(recent)


def funnel_counts_all(clicks: DataFrame) -> DataFrame:
    per_session = session_stage_counts(clicks, F.to_date("timestamp"))
    daily = per_session.groupBy(F.col("period").alias("date")).agg(
        *[F.count_if(F.col(f"n_{stage}") > 0).alias(f"sessions_with_{stage}")
          for stage, _, _ in FUNNEL_STAGES],
        *[F.sum(f"n_{stage}").cast("long").alias(f"total_{total}")
          for stage, _, total in FUNNEL_STAGES],
    )
    return daily.orderBy(F.desc("date"))


def conversion_funnel(funnel: DataFrame) -> DataFrame:
    """Stage-to-stage rates, overall rate and drop-offs; stages counted independently."""
    s = {stage: F.col(f"sessions_with_{stage}") for stage, _, _ in FUNNEL_STAGES}
    return funnel.select(
        "date",
        *[f"sessions_with_{stage}" for stage, _, _ in FUNNEL_STAGES],
        pct(s["product_view"], s["pageview"]).alias("pageview_to_product_rate"),
        pct(s["add_to_cart"], s["product_view"]).alias("product_to_cart_rate"),
        pct(s["checkout"], s["add_to_cart"]).alias("cart_to_checkout_rate"),
        pct(s["purchase"], s["checkout"]).alias("checkout_to_purchase_rate"),
        pct(s["purchase"], s["pageview"]).alias("overall_conversion_rate"),
        (s["pageview"] - s["product_view"]).alias("dropoff_after_pageview"),
        (s["product_view"] - s["add_to_cart"]).alias("dropoff_after_product_view"),
        (s["add_to_cart"] - s["checkout"]).alias("dropoff_after_add_to_cart"),
        (s["checkout"] - s["purchase"]).alias("dropoff_after_checkout"),
    ).orderBy(F.desc("date"))


def event_funnel_total(clicks: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    counts = since(clicks, lookback_start(as_of, days)).agg(
        F.count_if(_event("page_view")).alias("page_views"),
        F.count_if(_event("product_view")).alias("product_views"),
        F.count_if(_event("add_to_cart")).alias("add_to_carts"),
        F.count_if(_event("purchase")).alias("purchases"),
    )
    return counts.withColumn("conversion_rate_pct", pct("purchases", "page_views"))


def event_funnel_daily(funnel: DataFrame) -> DataFrame:
    t = {total: F.col(f"total_{total}") for _, _, total in FUNNEL_STAGES}
    return funnel.select(
        "date",
        *[f"total_{total}" for _, _, total in FUNNEL_STAGES],
        pct(t["product_views"], t["page_views"]).alias("view_to_product_pct"),
        pct(t["add_to_carts"], t["product_views"]).alias("product_to_cart_pct"),
        pct(t["checkouts"], t["add_to_carts"]).alias("cart_to_checkout_pct"),
        pct(t["purchases"], t["checkouts"]).alias("checkout_to_purchase_pct"),
        pct(t["purchases"], t["page_views"]).alias("overall_pct"),
    ).orderBy(F.desc("date"))


def session_funnel_month(clicks: DataFrame, year: int = 2025, month: int = 2) -> DataFrame:
    """Daily distinct sessions at four stages (no checkout) within one calendar month."""
    first, nxt = month_bounds(year, month)
    inside = clicks.where((F.col("timestamp") >= F.lit(f"{first} 00:00:00").cast("timestamp"))
                          & (F.col("timestamp") < F.lit(f"{nxt} 00:00:00").cast("timestamp")))
    if {"year", "month"} <= set(clicks.columns):
        inside = inside.where((F.col("year") == year) & (F.col("month") == month))
    daily = funnel_counts_all(inside)
    return daily.select(
        "date", "sessions_with_pageview", "sessions_with_product_view",
        "sessions_with_add_to_cart", "sessions_with_purchase",
    ).orderBy(F.desc("date"))


def product_in_page() -> Column:
    """The product id named by a '/product/<id>' page, else null."""
    pid = F.regexp_extract("page", PRODUCT_PAGE, 1)
    return F.when(pid != "", pid)


def stage_depth() -> Column:
    expr = None
    for ev, depth in STAGE_DEPTH.items():
        expr = F.when(_event(ev), depth) if expr is None else expr.when(_event(ev), depth)
    return expr.otherwise(0)


def session_metrics(clicks: DataFrame) -> DataFrame:
    """One row per session_id: who, when, how long, how many events and products, how deep."""
    viewed = F.when(_event("product_view"), product_in_page())
    # First aggregate to (session, product) so a session with thousands of events sends
    # one row per product it viewed, not one per event.
    per_product = clicks.groupBy("session_id", viewed.alias("product")).agg(
        F.min("customer_id").alias("customer_id"),
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.count(F.lit(1)).alias("events"),
        F.max(stage_depth()).alias("depth"),
        F.max(_event("purchase")).alias("bought"),
    )
    per_session = per_product.groupBy("session_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("events").cast("long").alias("event_count"),
        F.count("product").alias("products_viewed"),
        F.max("depth").cast("int").alias("deepest_stage"),
        F.max("bought").alias("converted"),
    )
    return per_session.select(
        "session_id", "customer_id", "session_start", "session_end",
        F.timestamp_diff("SECOND", "session_start", "session_end").cast("long")
        .alias("duration_seconds"),
        "event_count", "products_viewed", "deepest_stage", "converted",
    )


GRAINS = ("hour", "day", "week")


def clickstream_rollup(clicks: DataFrame, grain: str = "day") -> DataFrame:
    """Events, sessions and converting sessions per (period, device)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    period = F.date_trunc(grain, "timestamp")
    per_session = clicks.groupBy(period.alias("period_start"), "device", "session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.max(_event("purchase")).alias("bought"),
    )
    rolled = per_session.groupBy("period_start", "device").agg(
        F.sum("events").cast("long").alias("events"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("bought").alias("converting_sessions"),
    )
    return rolled.withColumn("conversion_rate_pct", pct("converting_sessions", "sessions"))


def approx_daily_visitors(clicks: DataFrame, rsd: float = 0.05) -> DataFrame:
    """Exact events and sketch-estimated distinct sessions and known customers per day."""
    return clicks.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("session_id", rsd).cast("long").alias("approx_sessions"),
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
    )


PROFILE_DIMENSIONS = ("event_type", "device")


def profile_clickstream(clicks: DataFrame, dimensions=PROFILE_DIMENSIONS) -> DataFrame:
    """Count and share of events per value of each dimension, in one scan."""
    pairs = clicks.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions
    ])).alias("p")).select("p.dimension", "p.value")
    counts = pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("events"))
    total = F.sum("events").over(Window.partitionBy("dimension"))
    return counts.withColumn("pct", pct(F.col("events"), total)).orderBy(
        "dimension", F.desc("events"), "value")


# --- sessionizing -------------------------------------------------------------------

def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def sessionize(clicks: DataFrame, gap_seconds: int = 30 * 60,
               bucket_seconds: int = 3600) -> DataFrame:
    """Re-derive customer sessions: a customer's session ends after more than
    ``gap_seconds`` without events; anonymous events keep their source session.

    A per-customer ordered window would put a hot account on one task. Instead each
    customer's timeline is cut into ``bucket_seconds`` buckets; windows run per
    (customer, bucket), and the two facts that cross a bucket edge - the previous event
    time and the current session's start - come from small per-bucket aggregates
    carried forward with a window over buckets.
    """
    gap_us = gap_seconds * 1_000_000
    known = clicks.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "session_id", "timestamp",
        F.floor(_micros(F.col("timestamp")) / (bucket_seconds * 1_000_000)).alias("bucket"),
    )
    by_customer = Window.partitionBy("customer_id").orderBy("bucket")

    # Round 1: the last event time of the previous non-empty bucket.
    edges = known.groupBy("customer_id", "bucket").agg(F.max("timestamp").alias("bucket_max"))
    edges = edges.select("customer_id", "bucket",
                         F.lag("bucket_max").over(by_customer).alias("prev_bucket_max"))
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy("timestamp")
    prev = F.coalesce(F.lag("timestamp").over(in_bucket), F.col("prev_bucket_max"))
    flagged = known.join(edges, ["customer_id", "bucket"]).withColumn(
        "is_start", prev.isNull() | ((_micros(F.col("timestamp")) - _micros(prev)) > gap_us)
    ).select("customer_id", "session_id", "timestamp", "bucket", "is_start")
    # Flagged events feed both the per-bucket starts and the final assignment; writing
    # them once to the shared checkpoint folder avoids running round 1 twice.
    checkpoint_root(clicks.sparkSession)
    flagged = flagged.checkpoint()

    # Round 2: the start of the session that is open at each bucket's first event.
    starts = flagged.groupBy("customer_id", "bucket").agg(
        F.max(F.when(F.col("is_start"), F.col("timestamp"))).alias("last_start"))
    carried = starts.select(
        "customer_id", "bucket",
        F.last("last_start", ignorenulls=True)
        .over(by_customer.rowsBetween(Window.unboundedPreceding, -1)).alias("open_start"),
    )
    # Events tied on time with a session's first event belong to that session, so the
    # first event sorts ahead of its ties.
    in_bucket_starts_first = Window.partitionBy("customer_id", "bucket").orderBy(
        "timestamp", F.desc("is_start"))
    running = F.max(F.when(F.col("is_start"), F.col("timestamp"))).over(
        in_bucket_starts_first.rowsBetween(Window.unboundedPreceding, 0))
    assigned = flagged.join(carried, ["customer_id", "bucket"]).withColumn(
        "session_start", F.coalesce(running, F.col("open_start")))

    customer_sessions = (
        assigned.groupBy("customer_id", "session_start", "session_id")
        .agg(F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("n"))
        .groupBy("customer_id", "session_start")
        .agg(F.max("end").alias("session_end"), F.sum("n").cast("long").alias("event_count"),
             F.count(F.lit(1)).alias("source_sessions"))
        .select(
            F.concat_ws("#", "customer_id", _micros(F.col("session_start")).cast("string"))
            .alias("derived_session_id"),
            "customer_id", "session_start", "session_end", "event_count", "source_sessions",
        )
    )
    anonymous = (
        clicks.where(F.col("customer_id").isNull())
        .groupBy("session_id")
        .agg(F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
             F.count(F.lit(1)).alias("event_count"))
        .select(
            F.concat(F.lit("anon#"), F.col("session_id")).alias("derived_session_id"),
            F.lit(None).cast("string").alias("customer_id"),
            "session_start", "session_end", "event_count",
            F.lit(1).cast("long").alias("source_sessions"),
        )
    )
    return customer_sessions.unionByName(anonymous)


# --- steps in order ------------------------------------------------------------------

def search_conversion(clicks: DataFrame) -> DataFrame:
    """Per day and search page, and per day over all pages (``search_page`` null), how many of
    the sessions that searched viewed or bought a product later. A later step exists exactly
    when the session's last one comes after its first search, so long sessions need no sort."""
    searches = (clicks.where(_event("search")).groupBy("session_id", F.to_date("timestamp").alias("date"), "page")
                .agg(F.min("timestamp").alias("searched")))
    steps = (clicks.where(F.col("event_type").isin("product_view", "purchase")).groupBy("session_id")
             .agg(F.max(F.when(_event("product_view"), F.col("timestamp"))).alias("viewed"),
                  F.max(F.when(_event("purchase"), F.col("timestamp"))).alias("bought")))
    sessions = (searches.select("session_id", "date", "searched", F.explode(F.array("page", F.lit(None))).alias("search_page"))
                .groupBy("session_id", "date", "search_page").agg(F.min("searched").alias("searched"))
                .join(steps, "session_id", "left"))
    viewed, bought = F.col("viewed") > F.col("searched"), F.col("bought") > F.col("searched")
    return (sessions.groupBy("date", "search_page")
            .agg(F.count("*").alias("search_sessions"), F.count_if(viewed).alias("viewing_sessions"),
                 F.count_if(bought).alias("buying_sessions"),
                 F.count_if(F.coalesce(viewed, F.lit(False)) | F.coalesce(bought, F.lit(False))).alias("converted_sessions"))
            .withColumn("conversion_pct", pct("converted_sessions", "search_sessions")))


def removed_units(clicks: DataFrame) -> DataFrame:
    """``(session_id, removed)``: units taken out of the cart again. A removal counts if its
    session added the same page before, or at the same time, and the unit is still there.

    With additions as +1 and removals as -1, the lowest point of the running sum below zero
    is the number of removals that found nothing."""
    change = F.when(_event("add_to_cart"), 1).otherwise(-1)
    moments = (clicks.where(F.col("event_type").isin("add_to_cart", "remove_from_cart"))
               .groupBy("session_id", "page", "timestamp")
               .agg(F.sum(change).alias("change"), F.count_if(_event("remove_from_cart")).alias("removals")))
    in_order = Window.partitionBy("session_id", "page").orderBy("timestamp")
    pages = (moments.withColumn("balance", F.sum("change").over(in_order)).groupBy("session_id", "page")
             .agg((F.sum("removals") + F.least(F.min("balance"), F.lit(0))).alias("removed")))
    return pages.groupBy("session_id").agg(F.sum("removed").alias("removed"))


def cart_abandonment(clicks: DataFrame) -> DataFrame:
    """Per day and device of a session's first addition to the cart: sessions that never buy,
    and the share of added units that are removed later. Takes conformed events."""
    added = _event("add_to_cart")
    carts = (clicks.groupBy("session_id")
             .agg(F.min(F.when(added, F.struct("timestamp", "device"))).alias("first"),
                  F.count_if(added).alias("carted"), F.count_if(_event("purchase")).alias("purchases"))
             .where("carted > 0").join(removed_units(clicks), "session_id", "left"))
    return (carts.groupBy(F.to_date("first.timestamp").alias("date"), F.col("first.device").alias("device"))
            .agg(F.count("*").alias("cart_sessions"), F.count_if(F.col("purchases") == 0).alias("abandoned_sessions"),
                 F.sum("carted").alias("carted_units"), F.sum("removed").alias("removed_units"))
            .select("date", "device", "cart_sessions", "abandoned_sessions",
                    pct("abandoned_sessions", "cart_sessions").alias("abandonment_pct"),
                    "carted_units", "removed_units", pct("removed_units", "carted_units").alias("removed_pct")))
