"""Data-quality checks. Each check returns rows of
``(table_name, check, column, observed, threshold, passed, reason)``.

Checks on one table are fused: one aggregate computes the row count, every null
fraction and the freshness together; one key aggregate computes uniqueness. A check
whose computation fails becomes a failed row and the suite carries on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.functions.calendar import DEFAULT_AS_OF, as_of_lit
from cartlake.functions.metrics import pct
from cartlake.functions.parsing import parse_decimal, parse_quantity, parse_timestamp

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("observed", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])
CHECK_COLUMNS = [f.name for f in CHECK_SCHEMA.fields]


def _row(table: str, check: str, column: str | None, observed: Column, threshold: float,
         passed: Column, reason: Column) -> Column:
    passed = F.coalesce(passed, F.lit(False))
    return F.struct(
        F.lit(table).alias("table_name"), F.lit(check).alias("check"),
        F.lit(column).cast("string").alias("column"),
        observed.cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"),
        passed.alias("passed"),
        F.when(~passed, reason).alias("reason"),
    )


def _rows(agg: DataFrame, structs: list[Column]) -> DataFrame:
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def table_checks(df: DataFrame, table: str, *, min_rows: int | None = None,
                 null_columns: Sequence[str] = (), null_limit: float = 0.01,
                 fresh_column: str | None = None, max_age_hours: float = 24,
                 as_of: str = DEFAULT_AS_OF, unique_key: Sequence[str] = ()) -> DataFrame:
    """Row count, null fractions, freshness and (given ``unique_key``) key uniqueness of
    one table in a single pass. With a key, rows are first aggregated per key value (null
    keys form one group), which costs no extra shuffle on a table already partitioned by
    that key, and the per-key results are rolled up."""
    per_row = [F.count(F.lit(1)).alias("_rows")]
    per_row += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}")
                for i, c in enumerate(null_columns)]
    if fresh_column:
        per_row.append(F.max(fresh_column).alias("_newest"))
    if unique_key:
        per_key = df.groupBy(*unique_key).agg(*per_row)
        agg = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
            *[F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).alias(f"_null_{i}")
              for i in range(len(null_columns))],
            *([F.max("_newest").alias("_newest")] if fresh_column else []),
            F.count_if(F.col("_rows") > 1).alias("_dups"),
        )
    else:
        agg = df.agg(*per_row)
    rows = F.col("_rows")
    structs = []
    if min_rows is not None:
        structs.append(_row(table, "row_count", None, rows, min_rows, rows >= min_rows,
                            F.format_string("row count %d below minimum %d", rows,
                                            F.lit(min_rows))))
    for i, c in enumerate(null_columns):
        frac = F.when(rows > 0, F.col(f"_null_{i}") / rows).otherwise(F.lit(0.0))
        structs.append(_row(table, "null_pct", c, frac, null_limit, frac <= null_limit,
                            F.format_string("null fraction %.4f above %.4f", frac,
                                            F.lit(float(null_limit)))))
    if fresh_column:
        age = (F.unix_micros(as_of_lit(as_of)) - F.unix_micros(F.col("_newest"))) / 3.6e9
        structs.append(_row(table, "freshness", fresh_column, age, max_age_hours,
                            age <= max_age_hours,
                            F.coalesce(F.format_string("newest row %.2f hours old, limit %.0f",
                                                       age, F.lit(float(max_age_hours))),
                                       F.lit("no timestamps"))))
    if unique_key:
        d = F.col("_dups")
        structs.append(_row(table, "unique", ",".join(unique_key), d, 0, d == 0,
                            F.format_string("%d key values repeat", d)))
    return _rows(agg, structs)


def check_unique(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Observed = number of key values occurring more than once (null keys group)."""
    repeated = df.groupBy(*key).count().agg(F.count_if(F.col("count") > 1).alias("_dups"))
    d = F.col("_dups")
    return _rows(repeated, [_row(table, "unique", ",".join(key), d, 0, d == 0,
                                 F.format_string("%d key values repeat", d))])


def check_row_count(df: DataFrame, table: str, minimum: int) -> DataFrame:
    return table_checks(df, table, min_rows=minimum)


def check_nulls(df: DataFrame, table: str, columns: Sequence[str], limit: float = 0.1) -> DataFrame:
    return table_checks(df, table, null_columns=columns, null_limit=limit)


def check_freshness(df: DataFrame, table: str, ts: str, hours: float = 24,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return table_checks(df, table, fresh_column=ts, max_age_hours=hours, as_of=as_of)


def failed_check(spark: SparkSession, table: str, check: str, column: str | None,
                 error: Exception) -> DataFrame:
    return spark.createDataFrame(
        [(table, check, column, None, None, False, f"check failed: {error}"[:500])], CHECK_SCHEMA)


def safe_check(spark: SparkSession, table: str, check: str, column: str | None, build):
    """Run a check builder; analysis errors become a failed row instead of stopping."""
    try:
        df = build()
        df.schema  # force analysis
        return df
    except Exception as error:  # a broken check must not stop the others
        return failed_check(spark, table, check, column, error)


TRANSACTION_NULL_COLUMNS = ("transaction_id", "customer_id", "product_id", "total_amount")
PRODUCT_NULL_COLUMNS = ("product_id", "name", "category", "price")


def _with_missing(df: DataFrame, columns: Sequence[str], kind: str = "string") -> DataFrame:
    """``df`` with a null column for each one that it lacks."""
    return df.withColumns({c: F.lit(None).cast(kind) for c in columns if c not in df.columns})


def quality_suite(tx: DataFrame, products: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The standard 13 checks on cleaned transactions and conformed products. A missing
    column counts as one of nulls, so it fails its own checks and no others."""
    spark = tx.sparkSession
    tx = _with_missing(_with_missing(tx, TRANSACTION_NULL_COLUMNS), ["transaction_date"], "timestamp")
    products = _with_missing(products, PRODUCT_NULL_COLUMNS)
    parts = [
        safe_check(spark, "transactions", "table", None, lambda: table_checks(
            tx, "transactions", min_rows=100, null_columns=TRANSACTION_NULL_COLUMNS,
            null_limit=0.01, fresh_column="transaction_date", max_age_hours=48, as_of=as_of,
            unique_key=["transaction_id"])),
        safe_check(spark, "products", "table", None, lambda: table_checks(
            products, "products", min_rows=10, null_columns=PRODUCT_NULL_COLUMNS,
            null_limit=0.01, unique_key=["product_id"])),
    ]
    return parts[0].unionByName(parts[1])


def quality_summary(results: DataFrame) -> DataFrame:
    """Total, passed, failed, success rate and all-passed (true when there are none)."""
    return results.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if("passed").alias("passed_checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
        F.coalesce(F.try_divide(F.count_if("passed"), F.count(F.lit(1))), F.lit(0.0))
        .cast("double").alias("success_rate"),
        (F.count_if(~F.col("passed")) == 0).alias("all_passed"),
    )


def check_range(df: DataFrame, table: str, column: str, lo: float = 1, hi: float = 5) -> DataFrame:
    """Min and max of a numeric column lie in [lo, hi]; counts out-of-range rows."""
    v = F.col(column).cast("double")
    agg = df.agg(
        F.min(v).alias("observed_min"), F.max(v).alias("observed_max"),
        F.count_if((v < lo) | (v > hi)).alias("out_of_range"),
    )
    inside = (F.col("observed_min") >= lo) & (F.col("observed_max") <= hi)
    return agg.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column"),
        "observed_min", "observed_max",
        F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"),
        "out_of_range",
        F.coalesce(inside, F.col("observed_min").isNull()).alias("passed"),
    )


def check_references(child: DataFrame, parent: DataFrame, key: str, child_table: str,
                     parent_table: str) -> DataFrame:
    """Child rows whose key is null or matches no parent row. The child is read once and
    counted per key before the join, so a key with very many rows travels as one."""
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    counts = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).join(parents, key, "left").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).alias("orphans"))
    return counts.select(
        F.lit(child_table).alias("child_table"), F.lit(parent_table).alias("parent_table"),
        F.lit(key).alias("key_column"), "child_rows", "orphans",
        (F.col("orphans") == 0).alias("passed"),
    )


def transaction_rules(as_of: str = DEFAULT_AS_OF) -> list[tuple[str, Column]]:
    """Documented rules on cleaned transactions: (name, violation). Nulls never violate."""
    return [
        ("total_matches",
         F.abs(F.col("total_amount") - F.col("quantity") * F.col("price")) > 0.01),
        ("positive_quantity", F.col("quantity") <= 0),
        ("positive_price", F.col("price") <= 0),
        ("no_future_dates", F.col("transaction_date") > as_of_lit(as_of)),
        ("normalised_status", ~F.col("status").isin("completed", "returned", "refunded")),
    ]


def review_rules() -> list[tuple[str, Column]]:
    return [
        ("rating_range", ~F.col("rating").between(1, 5)),
        ("votes_non_negative", F.col("helpful_votes") < 0),
    ]


def check_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """Violations per rule, in one aggregate; rules are caller-supplied Column predicates."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_v{i}")
                   for i, (_, cond) in enumerate(rules)])
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("rule"),
                        F.col("_rows").alias("rows"), F.col(f"_v{i}").alias("violations"),
                        (F.col(f"_v{i}") == 0).alias("passed"))
               for i, (name, _) in enumerate(rules)]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def check_business_rules(tx: DataFrame, reviews: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return check_rules(tx, "transactions", transaction_rules(as_of)).unionByName(
        check_rules(reviews, "reviews", review_rules()))


# --- schema drift -------------------------------------------------------------------

DECLARED_TRANSACTION_TYPES = (
    ("transaction_id", "string"), ("customer_id", "string"), ("product_id", "string"),
    ("quantity", "int"), ("price", "decimal(10,2)"), ("total_amount", "decimal(10,2)"),
    ("transaction_date", "timestamp"), ("status", "string"),
)


def _parses(column: str, declared: str) -> Column:
    c = F.col(column)
    if declared == "int":
        return parse_quantity(c)
    if declared.startswith("decimal"):
        return parse_decimal(c)
    if declared == "timestamp":
        return parse_timestamp(c)
    return c


def schema_drift(df: DataFrame, declared=DECLARED_TRANSACTION_TYPES) -> DataFrame:
    """Declared against actual columns: missing, added, retyped or ok, with the count of
    non-null values that will not parse as the declared type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    declared_map = dict(declared)
    entries = []
    aggs = []
    for name, dtype in declared:
        if name not in actual:
            entries.append((name, dtype, None, "missing", None))
            continue
        a = actual[name]
        state = "ok" if a in ("string", dtype) else "retyped"
        if dtype != "string" and a == "string":
            aggs.append(F.count_if(F.col(name).isNotNull() & _parses(name, dtype).isNull())
                        .alias(f"_u_{len(entries)}"))
            entries.append((name, dtype, a, state, f"_u_{len(entries)}"))
        else:
            entries.append((name, dtype, a, state, None))
    for name, a in actual.items():
        if name not in declared_map:
            entries.append((name, None, a, "added", None))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    structs = [F.struct(
        F.lit(name).alias("column"), F.lit(dtype).cast("string").alias("declared_type"),
        F.lit(a).cast("string").alias("actual_type"), F.lit(state).alias("state"),
        (F.col(u) if u else F.lit(0)).cast("long").alias("uncastable"))
        for name, dtype, a, state, u in entries]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


# --- trends and scorecard -----------------------------------------------------------

def quality_trends(raw: DataFrame) -> DataFrame:
    """Per event day of raw transactions: rows, null share, repeated ids, change."""
    day = F.to_date(parse_timestamp("transaction_date"))
    any_null = (F.col("customer_id").isNull() | F.col("product_id").isNull()
                | F.col("total_amount").isNull())
    per_id = raw.where(day.isNotNull()).groupBy(day.alias("date"), "transaction_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(any_null).alias("nulls"))
    daily = per_id.groupBy("date").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("nulls").cast("long").alias("_nulls"),
        F.count_if(F.col("n") > 1).alias("duplicate_ids"),
    )
    # The ordered window runs over one row per day, not over fact rows.
    w = Window.orderBy("date")
    return daily.select(
        "date", "rows", pct("_nulls", "rows").alias("null_pct"), "duplicate_ids",
        (F.col("rows") - F.lag("rows").over(w)).alias("rows_change"),
    )


def type_consistency(raw_tx: DataFrame, declared=DECLARED_TRANSACTION_TYPES) -> DataFrame:
    """Per declared typed column of raw transactions: the share of non-null values that
    do not parse as the declared type; the target is none."""
    typed = [(n, t) for n, t in declared if t != "string" and n in raw_tx.columns]
    agg = raw_tx.agg(*[F.count(F.col(n)).alias(f"_n_{n}") for n, _ in typed],
                     *[F.count_if(F.col(n).isNotNull() & _parses(n, t).isNull()).alias(f"_u_{n}")
                       for n, t in typed])
    structs = [F.struct(
        F.lit("transactions").alias("dataset"), F.lit("type_consistency").alias("dimension"),
        F.lit(n).alias("column"),
        F.coalesce(F.try_divide(F.col(f"_u_{n}"), F.col(f"_n_{n}")), F.lit(0.0)).cast("double")
        .alias("observed"),
        F.lit(0.0).alias("target"), (F.col(f"_u_{n}") == 0).alias("passed")) for n, _ in typed]
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


SCORE_SCHEMA = "dataset string, dimension string, column string, observed double, " \
    "target double, passed boolean"

# Documented targets: required fields never null, optional fields under 10% null,
# invalid values under 0.1%, newest row under 24 hours old.
OPTIONAL_NULL_TARGET = 0.10
INVALID_TARGET = 0.001
FRESHNESS_HOURS = 24.0


def _scores(df: DataFrame, dataset: str, measures: list, fresh_column: str | None = None,
            as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One aggregate over ``df`` scoring every measure
    ``(dimension, column, bad-row condition, target, zero_required)``: observed is the
    share of bad rows (0 for an empty table); passed means no bad row when
    ``zero_required``, else a share under the target. Freshness is scored from the same
    aggregate when ``fresh_column`` is given."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_b{i}")
             for i, (_, _, cond, _, _) in enumerate(measures)]
    if fresh_column:
        aggs.append(F.max(fresh_column).alias("_newest"))
    agg = df.agg(*aggs)
    structs = []
    for i, (dimension, column, _, target, zero_required) in enumerate(measures):
        share = F.coalesce(F.try_divide(F.col(f"_b{i}"), F.col("_rows")), F.lit(0.0)).cast("double")
        passed = (F.col(f"_b{i}") == 0) if zero_required else (share < target)
        structs.append(F.struct(
            F.lit(dataset).alias("dataset"), F.lit(dimension).alias("dimension"),
            F.lit(column).alias("column"), share.alias("observed"),
            F.lit(float(target)).alias("target"), passed.alias("passed")))
    if fresh_column:
        age = (F.unix_micros(as_of_lit(as_of)) - F.unix_micros(F.col("_newest"))) / 3.6e9
        structs.append(F.struct(
            F.lit(dataset).alias("dataset"), F.lit("freshness").alias("dimension"),
            F.lit(fresh_column).alias("column"), age.cast("double").alias("observed"),
            F.lit(FRESHNESS_HOURS).alias("target"),
            F.coalesce(age < FRESHNESS_HOURS, F.lit(False)).alias("passed")))
    return agg.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _completeness(required, optional) -> list:
    return ([("completeness", c, F.col(c).isNull(), 0.0, True) for c in required]
            + [("completeness", c, F.col(c).isNull(), OPTIONAL_NULL_TARGET, False)
               for c in optional])


def _duplicates(df: DataFrame, dataset: str, key: str) -> DataFrame:
    """Share of rows whose key repeats; passes only with no repeated key."""
    agg = df.groupBy(key).count().agg(
        F.count_if(F.col("count") > 1).alias("_keys"),
        F.sum(F.when(F.col("count") > 1, F.col("count"))).alias("_bad"),
        F.sum("count").alias("_rows"))
    return agg.select(
        F.lit(dataset).alias("dataset"), F.lit("uniqueness").alias("dimension"),
        F.lit(key).alias("column"),
        F.coalesce(F.try_divide(F.col("_bad"), F.col("_rows")), F.lit(0.0)).cast("double")
        .alias("observed"),
        F.lit(0.0).alias("target"), (F.coalesce(F.col("_keys"), F.lit(0)) == 0).alias("passed"))


def _references(df: DataFrame, dataset: str, parents: DataFrame) -> DataFrame:
    """Share of rows whose product_id is null or unknown to the catalog."""
    known = parents.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    flagged = df.select("product_id").join(known, "product_id", "left")
    return _scores(flagged, dataset, [("referential_integrity", "product_id",
                                       F.col("_known").isNull(), 0.0, True)])


def quality_scorecard(tx: DataFrame, products: DataFrame, clicks: DataFrame,
                      reviews: DataFrame, as_of: str = DEFAULT_AS_OF,
                      raw_tx: DataFrame | None = None) -> DataFrame:
    """Each dataset against the documented quality targets: required fields 0% null,
    optional fields under 10% null, no duplicate keys, invalid values under 0.1%, newest
    row under 24 hours old, every product reference resolvable, and (given ``raw_tx``)
    every raw value of its declared type. One row per (dataset, dimension, column).

    Completeness, validity and freshness of a table come from one aggregate; keys and
    references need one more pass each."""
    statuses = ("completed", "returned", "refunded")
    events = ("page_view", "product_view", "add_to_cart", "remove_from_cart",
              "checkout_start", "purchase", "search")
    parts = [
        _scores(tx, "transactions", _completeness(
            ["transaction_id", "customer_id", "product_id", "quantity", "price",
             "total_amount", "status"], ["transaction_date"]) + [
            ("validity", "status", ~F.col("status").isin(*statuses), INVALID_TARGET, False),
            ("validity", "transaction_date", F.col("transaction_date") > as_of_lit(as_of),
             INVALID_TARGET, False),
        ], "transaction_date", as_of),
        _scores(products, "products", _completeness(
            ["product_id", "name", "category", "brand", "price", "stock"],
            ["weight_kg", "rating", "review_count"])),
        _scores(clicks, "clickstream", _completeness(
            ["session_id", "event_type", "page", "timestamp", "device"],
            ["customer_id", "ip_address", "user_agent"]) + [
            ("validity", "event_type", ~F.col("event_type").isin(*events), INVALID_TARGET,
             False),
        ], "timestamp", as_of),
        _scores(reviews, "reviews", _completeness(
            ["review_id", "product_id", "customer_id", "rating", "review_date"],
            ["review_text"]) + [
            ("validity", "rating", ~F.col("rating").between(1, 5), INVALID_TARGET, False),
            ("validity", "helpful_votes", F.col("helpful_votes") < 0, INVALID_TARGET, False),
        ]),
        _duplicates(tx, "transactions", "transaction_id"),
        _duplicates(products, "products", "product_id"),
        _duplicates(reviews, "reviews", "review_id"),
        _references(tx, "transactions", products),
        _references(reviews, "reviews", products),
    ]
    if raw_tx is not None:
        parts.append(type_consistency(raw_tx))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
