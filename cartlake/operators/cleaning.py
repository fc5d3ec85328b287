"""Cleaning: raw landing rows -> typed, de-duplicated processed-zone rows.

Every step is a ``DataFrame -> DataFrame`` function, so a job is a ``transform`` chain
and each step can be tested alone. Nothing here raises on bad input: text that does not
parse becomes null and the filter decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.calendar import DEFAULT_AS_OF, as_of_lit
from cartlake.functions.parsing import (
    normalize_status,
    parse_decimal,
    parse_quantity,
    parse_timestamp,
)

# Output columns of the cleaned transaction table, in order.
CLEAN_TRANSACTION_COLUMNS = (
    "transaction_id", "customer_id", "product_id", "quantity", "price", "total_amount",
    "transaction_date", "status", "processing_timestamp", "processing_date",
    "revenue_category", "transaction_hour", "day_of_week", "is_weekend",
    "year", "month", "day",
)

# The total order that picks one row per transaction_id: earliest event first.
DEDUP_ORDER = ("transaction_date", "customer_id", "product_id", "quantity", "price",
               "status", "total_amount")

# Revenue bands on total_amount: (label, inclusive lower bound), highest first.
REVENUE_BANDS = (("high", 100), ("medium", 50))


# --- T1, T2, T8: typing -------------------------------------------------------------

def parse_timestamps(df: DataFrame, columns: Sequence[str] = ("transaction_date",),
                     fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    return df.withColumns({c: parse_timestamp(c, fmt) for c in columns})


def cast_columns(df: DataFrame) -> DataFrame:
    """quantity -> int (truncated toward zero), price and total -> decimal(10,2)."""
    return df.withColumns({
        "quantity": parse_quantity("quantity"),
        "price": parse_decimal("price"),
        "total_amount": parse_decimal("total_amount"),
    })


def normalize_statuses(df: DataFrame) -> DataFrame:
    return df.withColumn("status", normalize_status("status"))


def parse_transactions(raw: DataFrame) -> DataFrame:
    """Typed view of raw transaction text (no rows removed)."""
    return raw.transform(parse_timestamps).transform(cast_columns).transform(normalize_statuses)


# --- T3, T4: repair and filter ------------------------------------------------------

def repair_totals(df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """total_amount := quantity x price when it is null or off by more than ``tolerance``.
    The product of int and decimal(10,2) widens the column to decimal(21,2)."""
    expected = F.col("quantity") * F.col("price")
    off = F.abs(F.col("total_amount") - expected) > F.lit(tolerance).cast("decimal(10,2)")
    return df.withColumn(
        "total_amount",
        F.when(F.col("total_amount").isNull() | off, expected).otherwise(F.col("total_amount")),
    )


def is_valid_transaction() -> Column:
    """Positive quantity, price and total and three ids; a null comparison fails."""
    return F.coalesce(
        (F.col("quantity") > 0) & (F.col("price") > 0) & (F.col("total_amount") > 0)
        & F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull(),
        F.lit(False),
    )


def filter_valid(df: DataFrame) -> DataFrame:
    return df.where(is_valid_transaction())


def reject_rules() -> tuple[tuple[str, Column], ...]:
    """(reason, failing condition), in ascending reason order."""
    return (
        ("bad_price", ~F.coalesce(F.col("price") > 0, F.lit(False))),
        ("bad_quantity", ~F.coalesce(F.col("quantity") > 0, F.lit(False))),
        ("bad_total", ~F.coalesce(F.col("total_amount") > 0, F.lit(False))),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("missing_transaction_id", F.col("transaction_id").isNull()),
    )


def reject_reasons() -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in reject_rules()]))


# --- T5: one row per key ------------------------------------------------------------

def deduplicate(df: DataFrame, key: Sequence[str] = ("transaction_id",),
                order: Sequence[str] = DEDUP_ORDER) -> DataFrame:
    """Keep the least row per key by ``order`` ascending, nulls last.

    ``row_number() = 1`` lets Spark insert a partial group limit before the shuffle,
    so each map task sends at most one row per key."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# --- T6, T7, T9, T10: derived columns -----------------------------------------------

def add_audit_columns(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ts = as_of_lit(as_of)
    return df.withColumns({"processing_timestamp": ts, "processing_date": F.to_date(ts)})


def add_partition_columns(df: DataFrame, ts: str = "transaction_date",
                          grain: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    parts = {"year": F.year, "month": F.month, "day": F.dayofmonth, "hour": F.hour}
    return df.withColumns({g: parts[g](F.col(ts)) for g in grain})


def add_revenue_category(df: DataFrame, bands=REVENUE_BANDS, default: str = "low") -> DataFrame:
    expr = None
    for label, lower in bands:
        cond = F.col("total_amount") >= lower
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return df.withColumn("revenue_category", expr.otherwise(default))


def add_time_features(df: DataFrame) -> DataFrame:
    dow = F.dayofweek("transaction_date")
    return df.withColumns({
        "transaction_hour": F.hour("transaction_date"),
        "day_of_week": dow,
        "is_weekend": F.coalesce(dow.isin(1, 7), F.lit(False)),
    })


def clean_transactions(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw transaction text -> one typed, enriched row per transaction_id."""
    return (
        raw.select("transaction_id", "customer_id", "product_id", "quantity",
                   "price", "total_amount", "transaction_date", "status")
        .transform(parse_transactions)
        .transform(repair_totals)
        .transform(filter_valid)
        .transform(deduplicate)
        .transform(add_audit_columns, as_of)
        .transform(add_partition_columns)
        .transform(add_revenue_category)
        .transform(add_time_features)
        .select(*CLEAN_TRANSACTION_COLUMNS)
    )


# --- V9 and A9 ----------------------------------------------------------------------

def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaning filter rejects, unchanged, with the ascending names of every
    failed rule. Together with the kept rows they add up to the raw table."""
    typed = (
        raw.withColumns({f"_{c}": F.col(c) for c in ("quantity", "price", "total_amount")})
        .transform(cast_columns)
        .transform(repair_totals)
        .withColumn("reasons", reject_reasons())
    )
    out = typed.where(F.size("reasons") > 0)
    return out.select(
        *[F.col(f"_{c}").alias(c) if c in ("quantity", "price", "total_amount") else F.col(c)
          for c in raw.columns],
        "reasons",
    )


def kept_rows(raw: DataFrame) -> DataFrame:
    """The complement of :func:`quarantine_rows`: raw rows that continue to cleaning."""
    typed = (
        raw.withColumns({f"_{c}": F.col(c) for c in ("quantity", "price", "total_amount")})
        .transform(cast_columns)
        .transform(repair_totals)
    )
    return typed.where(is_valid_transaction()).select(
        *[F.col(f"_{c}").alias(c) if c in ("quantity", "price", "total_amount") else F.col(c)
          for c in raw.columns]
    )


def recover_rows(raw: DataFrame) -> DataFrame:
    """Rejected transactions whose missing or impossible quantity or price follows from the
    other one and the row's own total: one row per transaction_id that has no valid row.
    Amounts are compared and rounded in whole cents."""
    typed = parse_transactions(raw)
    valid = typed.transform(repair_totals).transform(filter_valid).select("transaction_id")
    total, price = ((F.col(c) * 100).cast("long") for c in ("total_amount", "price"))
    quantity = F.col("quantity").cast("long")
    no_quantity, no_price = (~F.coalesce(F.col(c) > 0, F.lit(False)) for c in ("quantity", "price"))
    guessed = (typed.where((F.col("total_amount") > 0) & (no_quantity != no_price)
                           & F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
               .withColumns({
                   "repaired": F.when(no_quantity, "quantity").otherwise("price"),
                   "units": F.when(no_quantity, F.call_function("div", 2 * total + price, 2 * price)).otherwise(quantity),
                   "cents": F.when(no_price, F.call_function("div", 2 * total + quantity, 2 * quantity)).otherwise(price)})
               .where((F.col("units") > 0) & (F.col("cents") > 0) & (F.abs(F.col("units") * F.col("cents") - total) <= 1))
               .withColumns({"quantity": F.col("units").try_cast("int"),
                             "price": (F.col("cents").cast("decimal(12,0)") / 100).cast("decimal(10,2)"),
                             "total_amount": F.col("total_amount").cast("decimal(21,2)")}).where("quantity is not null"))
    return (guessed.join(valid, "transaction_id", "left_anti").transform(deduplicate, order=(*DEDUP_ORDER, "repaired"))
            .select("transaction_id", "customer_id", "product_id", "quantity", "price", "total_amount",
                    "transaction_date", "status", "repaired"))


def etl_row_counts(raw: DataFrame) -> DataFrame:
    """Rows read, valid, after de-duplication and written, in one shuffle on the key."""
    flagged = (
        raw.select("transaction_id", "customer_id", "product_id", "quantity", "price",
                   "total_amount")
        .transform(cast_columns)
        .transform(repair_totals)
        .select("transaction_id", is_valid_transaction().alias("valid"))
    )
    per_key = flagged.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("valid").alias("v")
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("rows_valid"),
        F.count_if(F.col("v") > 0).cast("long").alias("rows_deduplicated"),
    )
    return totals.select(
        "rows_read", "rows_valid", "rows_deduplicated",
        F.col("rows_deduplicated").alias("rows_written"),
        (F.col("rows_read") - F.col("rows_valid")).alias("rows_rejected"),
        (F.col("rows_valid") - F.col("rows_deduplicated")).alias("duplicates_removed"),
    )


# --- T13: the other three datasets --------------------------------------------------

PRODUCT_ORDER = ("price", "stock", "name", "category", "brand", "weight_kg", "rating",
                 "review_count", "is_active")


def conform_products(products: DataFrame) -> DataFrame:
    """One row per product_id: the least listing by PRODUCT_ORDER (nulls last, false
    before true), typed to the catalog's decimals and trimmed. A number too large for its
    type becomes null."""
    kept = deduplicate(products, ("product_id",), PRODUCT_ORDER)
    return kept.select(
        "product_id",
        F.trim("name").alias("name"),
        F.trim("category").alias("category"),
        F.trim("brand").alias("brand"),
        F.col("price").try_cast("decimal(10,2)").alias("price"),
        F.col("stock").try_cast("int").alias("stock"),
        F.col("weight_kg").try_cast("decimal(5,2)").alias("weight_kg"),
        F.round(F.col("rating").try_cast("decimal(10,4)"), 1).try_cast("decimal(2,1)").alias("rating"),
        F.col("review_count").try_cast("int").alias("review_count"),
        F.col("is_active").cast("boolean").alias("is_active"),
    )


CLICKSTREAM_COLUMNS = ("session_id", "customer_id", "event_type", "page", "timestamp",
                       "device", "browser", "ip_address", "user_agent")


# Whole events that one task compares for repeats, about 1 KB of memory each.
EVENTS_PER_TASK = 250_000


def conform_clickstream(clicks: DataFrame) -> DataFrame:
    """Exact repeated events collapse; event-time partition columns added.

    Events are dealt by their content first. Few repeat, so collapsing them before the
    shuffle would hold nearly every event of a task's files in memory and save nothing.
    Beyond ``EVENTS_PER_TASK`` for every core, the number of tasks follows the number of
    events, so that a larger table takes more tasks and not larger ones."""
    events = clicks.select(*CLICKSTREAM_COLUMNS)
    tasks = -(-events.count() // EVENTS_PER_TASK)
    if tasks > clicks.sparkSession.sparkContext.defaultParallelism:
        dealt = events.repartition(tasks, *CLICKSTREAM_COLUMNS)
    else:
        dealt = events.repartition(*CLICKSTREAM_COLUMNS)
    return dealt.dropDuplicates().transform(
        add_partition_columns, "timestamp", ("year", "month", "day", "hour"))


REVIEW_COLUMNS = ("review_id", "product_id", "customer_id", "rating", "review_text",
                  "review_date", "verified_purchase", "helpful_votes")


def conform_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (repeats are identical copies), plus year and month."""
    return (
        reviews.select(*REVIEW_COLUMNS)
        .dropDuplicates(["review_id"])
        .withColumns({"year": F.year("review_date"), "month": F.month("review_date")})
    )


# --- T14 ----------------------------------------------------------------------------

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def mask_pii(clicks: DataFrame, salt: str = "retail") -> DataFrame:
    """Salted SHA-256 of customer_id, last IPv4 octet zeroed (non-IPv4 -> null), no
    user agent. Row count and all other columns unchanged."""
    ip = F.col("ip_address")
    return clicks.select(*CLICKSTREAM_COLUMNS).withColumns({
        "customer_id": F.sha2(F.concat(F.lit(salt), F.col("customer_id")), 256),
        "ip_address": F.when(ip.rlike(IPV4_PATTERN),
                             F.regexp_replace(ip, r"\.[0-9]+$", ".0")),
        "user_agent": F.lit(None).cast("string"),
    })
