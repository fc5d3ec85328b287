"""Product, category and review reports.

The pattern throughout: aggregate the fact table to the join key first (partial
aggregation on the map side), then join the small result to the catalog. The catalog
does not grow with the data, so Catalyst can broadcast it by its measured size; the
fact side is never broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.functions.calendar import DEFAULT_AS_OF, lookback_start, month_bounds
from cartlake.functions.metrics import avg_double, pct, ratio_pct
from cartlake.operators.sales import lookback
from cartlake.session import checkpoint_root

MONEY = "decimal(38,2)"


def _completed(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("status") == "completed")


def _sales_by_product_customer(tx: DataFrame) -> DataFrame:
    """(product, customer) -> units, revenue, orders; the cleaned table has one row per
    transaction_id, so orders is a row count."""
    return tx.groupBy("product_id", "customer_id").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def _rounded_mean(sum_col: Column, count_col: Column, places: int) -> Column:
    return F.round(F.try_divide(sum_col.cast("decimal(38,10)"), count_col), places) \
        .cast("double")


def top_products(tx: DataFrame, products: DataFrame, as_of: str = DEFAULT_AS_OF,
                 days: int = 30, n: int = 20) -> DataFrame:
    """Top n catalog listings by completed revenue in the lookback. Every catalog row of
    a product is joined, so a product listed k times counts each sale k times."""
    sales = _sales_by_product_customer(_completed(lookback(tx, as_of, days))).groupBy(
        "product_id").agg(
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
    )
    listings = products.groupBy("product_id", "name", "category", "brand").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(F.col("rating").cast("decimal(20,10)")).alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )
    joined = sales.join(listings, "product_id")
    return joined.select(
        "product_id",
        F.col("name").alias("product_name"),
        "category", "brand",
        (F.col("units") * F.col("k")).cast("long").alias("total_quantity_sold"),
        (F.col("revenue") * F.col("k")).cast(MONEY).alias("total_revenue"),
        F.col("orders").cast("long").alias("number_of_orders"),
        F.col("customers").cast("long").alias("unique_customers"),
        (F.col("revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
        _rounded_mean(F.col("rating_sum"), F.col("rating_n"), 2).alias("avg_product_rating"),
    ).orderBy(F.desc("total_revenue"), "product_id", "product_name").limit(n)


def top_product_names(tx: DataFrame, products: DataFrame, as_of: str = DEFAULT_AS_OF,
                      days: int = 30, n: int = 20) -> DataFrame:
    """As top_products, grouped by (name, category) so products sharing both merge."""
    pairs = _sales_by_product_customer(_completed(lookback(tx, as_of, days)))
    listings = products.groupBy("product_id", "name", "category").agg(
        F.count(F.lit(1)).alias("k"))
    per_customer = pairs.join(listings, "product_id").groupBy(
        "name", "category", "customer_id").agg(
        F.sum(F.col("units") * F.col("k")).alias("units"),
        F.sum(F.col("revenue") * F.col("k")).alias("revenue"),
        F.sum("orders").alias("orders"),
    )
    grouped = per_customer.groupBy("name", "category").agg(
        F.sum("units").cast("long").alias("total_quantity_sold"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("orders").cast("long").alias("number_of_orders"),
        F.count(F.lit(1)).alias("unique_customers"),
    )
    return grouped.select(
        F.col("name").alias("product_name"), "category", "total_quantity_sold",
        "total_revenue", "number_of_orders", "unique_customers",
    ).orderBy(F.desc("total_revenue"), F.asc_nulls_last("product_name"),
              F.asc_nulls_last("category")).limit(n)


def top_rated_products(reviews: DataFrame, products: DataFrame, year: int = 2025,
                       month: int = 3, n: int = 20, min_reviews: int = 10) -> DataFrame:
    """Top n product names by mean rating among reviews of one month."""
    first, nxt = month_bounds(year, month)
    month_reviews = reviews.where(
        (F.col("review_date") >= F.lit(str(first)).cast("date"))
        & (F.col("review_date") < F.lit(str(nxt)).cast("date"))
    ).dropDuplicates(["review_id"])
    per_product = month_reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.count_if("verified_purchase").alias("verified"),
    )
    names = products.groupBy("product_id", "name").agg(F.count(F.lit(1)).alias("k"))
    grouped = per_product.join(names, "product_id").groupBy("name").agg(
        F.sum(F.col("rating_sum") * F.col("k")).alias("rating_sum"),
        F.sum(F.col("rating_n") * F.col("k")).alias("rating_n"),
        F.sum(F.col("reviews") * F.col("k")).cast("long").alias("review_count"),
        F.sum(F.col("verified") * F.col("k")).cast("long").alias("verified_count"),
    )
    return grouped.where(F.col("review_count") >= min_reviews).select(
        "name",
        _rounded_mean(F.col("rating_sum"), F.col("rating_n"), 2).alias("avg_rating"),
        "review_count", "verified_count",
    ).orderBy(F.desc_nulls_last("avg_rating"), F.desc("review_count"), "name").limit(n)


def category_summary(products: DataFrame) -> DataFrame:
    """Active products per category (as stored): count, mean price, mean rating."""
    return (
        products.where(F.col("is_active"))
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("product_count"),
             avg_double("price").alias("avg_price"),
             avg_double("rating").alias("avg_rating"))
        .orderBy(F.desc("product_count"), "category")
    )


def profile_products(products: DataFrame) -> DataFrame:
    """Count, mean price and total stock per category plus one total row (a rollup)."""
    rolled = products.rollup("category").agg(
        F.grouping("category").alias("g"),
        F.count(F.lit(1)).alias("product_count"),
        avg_double("price").alias("avg_price"),
        F.sum("stock").cast("long").alias("total_stock"),
    )
    return rolled.select(
        "category", (F.col("g") == 1).alias("is_total"), "product_count", "avg_price",
        "total_stock",
    ).orderBy("is_total", F.desc("product_count"), "category")


def enrich_products(products: DataFrame, tx: DataFrame, as_of: str = DEFAULT_AS_OF,
                    days: int = 30) -> DataFrame:
    """Catalog rows with stock value, price index within category, recent units and
    days of cover. The category mean is a window over the catalog, not over facts."""
    units = (
        lookback(_completed(tx), as_of, days)
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("units_sold_30d"))
    )
    by_category = Window.partitionBy("category")
    cat_avg = F.sum("price").over(by_category).cast("double") / F.count("price").over(by_category)
    enriched = products.select(
        "product_id", "category", "price", "stock",
        (F.col("price") * F.col("stock")).cast("decimal(21,2)").alias("stock_value"),
        cat_avg.alias("category_avg_price"),
    ).join(units, "product_id", "left")
    units_col = F.coalesce("units_sold_30d", F.lit(0)).cast("long")
    return enriched.select(
        "product_id", "category", "price", "stock", "stock_value", "category_avg_price",
        F.when(F.col("category_avg_price") != 0,
               F.col("price").cast("double") / F.col("category_avg_price"))
        .alias("price_index"),
        units_col.alias("units_sold_30d"),
        F.when(units_col != 0, F.col("stock") / (units_col / F.lit(30.0)))
        .alias("days_of_cover"),
    )


def _sales_by_product(tx: DataFrame) -> DataFrame:
    return tx.groupBy("product_id").agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        F.count_if(F.col("status") == "returned").alias("returned"),
        F.count_if(F.col("status") == "refunded").alias("refunded"),
    )


def revenue_by_category(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue, orders, units and share of the joined total per category."""
    per = _sales_by_product(_completed(tx)).join(
        products.select("product_id", "category"), "product_id")
    cats = per.groupBy("category").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("units").cast("long").alias("units"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return cats.withColumn("revenue_share_pct", ratio_pct(F.col("revenue"), total)) \
        .orderBy(F.desc("revenue"), "category")


RETURN_GROUPS = ("product_id", "brand", "category")


def return_rates(tx: DataFrame, products: DataFrame, by: str = "category") -> DataFrame:
    """Returned and refunded shares of orders per product, brand or category."""
    if by not in RETURN_GROUPS:
        raise ValueError(f"by must be one of {RETURN_GROUPS}")
    per = _sales_by_product(tx).join(products.select("product_id", "brand", "category"),
                                      "product_id")
    grouped = per.groupBy(F.col(by).alias("group_value")).agg(
        F.sum("orders").cast("long").alias("orders"),
        F.sum("returned").cast("long").alias("returned_orders"),
        F.sum("refunded").cast("long").alias("refunded_orders"),
    )
    return grouped.select(
        "group_value", "orders", "returned_orders", "refunded_orders",
        pct("returned_orders", "orders").alias("return_rate_pct"),
        pct("refunded_orders", "orders").alias("refund_rate_pct"),
    )


def top_products_by_category(tx: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Rank products within each category by completed revenue; ties by product_id.
    The ranking window runs over per-product rows (catalog-sized), never fact rows."""
    per = _sales_by_product(_completed(tx)).join(
        products.select("product_id", "category"), "product_id")
    w = Window.partitionBy("category").orderBy(F.desc("revenue"), "product_id")
    ranked = per.select(
        "category", "product_id",
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("units").cast("long").alias("units"),
        F.row_number().over(w).alias("rank"),
    ).where(F.col("rank") <= n)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id",
                         "revenue", "units")


def product_performance(clicks: DataFrame, tx: DataFrame, products: DataFrame,
                        reviews: DataFrame, as_of: str = DEFAULT_AS_OF,
                        days: int = 30) -> DataFrame:
    """Views, carts, sales and review standing per catalog product over one period."""
    start = lookback_start(as_of, days)
    start_ts = F.lit(start).cast("timestamp")
    page_product = F.regexp_extract("page", r"^/product/(.*)$", 1)
    traffic = (
        clicks.where((F.col("timestamp") >= start_ts)
                     & F.col("event_type").isin("product_view", "add_to_cart")
                     & F.col("page").startswith("/product/"))
        .groupBy(page_product.alias("product_id"))
        .agg(F.count_if(F.col("event_type") == "product_view").alias("views"),
             F.count_if(F.col("event_type") == "add_to_cart").alias("carts"))
    )
    sales = (
        lookback(_completed(tx), as_of, days)
        .groupBy("product_id", "customer_id")
        .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("revenue"))
        .groupBy("product_id")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
             F.count(F.lit(1)).alias("buyers"))
    )
    rated = (
        reviews.where(F.col("review_date") >= F.lit(start[:10]).cast("date"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("reviews"), avg_double("rating").alias("avg_rating"))
    )
    out = (
        products.select("product_id")
        .join(traffic, "product_id", "left")
        .join(sales, "product_id", "left")
        .join(rated, "product_id", "left")
    )
    views = F.coalesce("views", F.lit(0)).cast("long")
    buyers = F.coalesce("buyers", F.lit(0)).cast("long")
    return out.select(
        "product_id",
        views.alias("views"),
        F.coalesce("carts", F.lit(0)).cast("long").alias("carts"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        buyers.alias("buyers"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        "avg_rating",
        pct(buyers, views).alias("view_to_buyer_pct"),
    )


def merge_master(tx: DataFrame, products: DataFrame, clicks: DataFrame,
                 reviews: DataFrame) -> DataFrame:
    """One wide row per transaction. Each other source is aggregated to its join key
    first, so every join is many-to-one and the row count equals the left side."""
    review_stats = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), avg_double("rating").alias("avg_review_rating"))
    activity = (
        clicks.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", F.to_date("timestamp").alias("activity_date"), "session_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .groupBy("customer_id", "activity_date")
        .agg(F.count(F.lit(1)).alias("sessions_that_day"),
             F.sum("events").alias("events_that_day"))
    )
    out = (
        tx.withColumn("activity_date", F.to_date("transaction_date"))
        .join(products.select("product_id", F.col("name").alias("product_name"), "category",
                              "brand"), "product_id", "left")
        .join(review_stats, "product_id", "left")
        .join(activity, ["customer_id", "activity_date"], "left")
    )
    return out.select(
        "transaction_id", "customer_id", "product_id", "transaction_date", "status",
        "total_amount", "product_name", "category", "brand",
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
        "avg_review_rating",
        F.coalesce("sessions_that_day", F.lit(0)).cast("long").alias("sessions_that_day"),
        F.coalesce("events_that_day", F.lit(0)).cast("long").alias("events_that_day"),
    )


def profile_reviews(reviews: DataFrame) -> DataFrame:
    """Rating histogram with the overall mean rating and verified share on every row."""
    per = reviews.groupBy("rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("verified_purchase").alias("verified"),
    )
    everything = Window.partitionBy()
    total = F.sum("reviews").over(everything)
    rated = F.sum(F.when(F.col("rating").isNotNull(), F.col("reviews"))).over(everything)
    rating_sum = F.sum(F.col("rating").cast("long") * F.col("reviews")).over(everything)
    return per.select(
        "rating", "reviews",
        pct(F.col("reviews"), total).alias("pct"),
        (rating_sum.cast("double") / rated).alias("avg_rating"),
        pct(F.sum("verified").over(everything), total).alias("verified_pct"),
    ).orderBy(F.asc_nulls_first("rating"))


WORD = r"[\p{L}\p{M}\p{Nd}]+"


def review_terms(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and word of conformed reviews: how many reviews say it, and their mean
    rating. Words are runs of letters, combining marks and digits in lower case. A review
    gives each of its words once, and map tasks add them up, so a word of every review costs
    no more than a rare one. Reviews of unknown products have no category."""
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_text", F.lit(WORD), F.lit(0)), F.lower))
    rated = F.when(F.col("rating").between(1, 5), F.col("rating"))
    return (reviews.where("review_text is not null").select("product_id", "review_text", "rating")
            .join(products.select("product_id", "category"), "product_id", "left")
            .select("category", rated.alias("rating"), F.explode(words).alias("word"))
            .groupBy("category", "word").agg(F.count("*").alias("review_count"), avg_double("rating").alias("avg_rating")))


# --- co-purchases -------------------------------------------------------------------

PAIR_SCHEMA = T.StructType([
    T.StructField("a", T.IntegerType()),
    T.StructField("b", T.IntegerType()),
    T.StructField("support", T.LongType()),
])


def _pair_counts_in_partition(n_items: int, cells: int = 16_000_000, held_rows: int = 2_000_000):
    """How many baskets hold each pair of products. A task reads its rows, sorted by customer,
    in parts of about ``held_rows``, kept as numbers. Each part counts its pairs in a matrix of
    at most ``cells``, some products against all, and gives the non-zeros a few rows at a time.
    So neither memory nor output grow with the number of customers or the size of a basket."""
    import numpy as np
    import pandas as pd

    def run(batches):
        customers, items, held = [], [], 0
        last, number = None, 0  # customers are numbered in the order they come
        for batch in batches:
            names = batch["customer_id"]
            if names.empty:
                continue
            new = (names != names.shift(fill_value=last)).to_numpy()
            customers.append(number + np.cumsum(new))
            items.append(batch["idx"].to_numpy(dtype=np.int32))
            last, number = names.iloc[-1], int(customers[-1][-1])
            held += len(names)
            if held >= held_rows:
                owner, item = np.concatenate(customers), np.concatenate(items)
                whole = int(np.searchsorted(owner, number))  # the last basket may go on
                yield from count(owner[:whole], item[:whole])
                customers, items, held = [owner[whole:]], [item[whole:]], len(owner) - whole
        if held:
            yield from count(np.concatenate(customers), np.concatenate(items))

    def count(owner, item):
        order = np.lexsort((item, owner))
        owner, item = owner[order], item[order]
        ends = np.searchsorted(owner, owner, side="right")
        by_item = np.argsort(item, kind="stable")
        tile = max(1, cells // n_items)
        for low in range(0, n_items, tile):
            together = np.zeros((min(tile, n_items - low), n_items), dtype=np.int32)
            first, stop = np.searchsorted(item[by_item], (low, low + tile))
            for at in by_item[first:stop].tolist():
                together[item[at] - low][item[at + 1:ends[at]]] += 1
            step = max(1, cells // 8 // n_items)
            for top in range(0, len(together), step):
                rows = together[top:top + step]
                a, b = np.nonzero(rows)
                if len(a):
                    yield pd.DataFrame({"a": (a + low + top).astype(np.int32), "b": b.astype(np.int32),
                                        "support": rows[a, b].astype(np.int64)})

    return run


def co_purchases(tx: DataFrame, min_support: int = 5) -> DataFrame:
    """Ordered product pairs bought by at least ``min_support`` common customers, with
    confidence and lift. Baskets are distinct (customer, product) over completed sales.

    Only products bought by at least ``min_support`` customers can be in a qualifying
    pair, so the item index covers those alone. Pair counts are accumulated inside each
    task over its customers (hash-partitioned by customer), then summed by pair."""
    # Baskets are read three times (item counts, customer count, pair counts), so they
    # are written once to the shared checkpoint folder instead of re-cleaning the input.
    checkpoint_root(tx.sparkSession)
    baskets = _completed(tx).select("customer_id", "product_id").distinct().checkpoint()
    counts = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("cnt"))
    frequent = counts.where(F.col("cnt") >= min_support)
    index = frequent.select(
        "product_id", "cnt",
        (F.dense_rank().over(Window.orderBy("product_id")) - 1).cast("int").alias("idx"))
    # The index is read three times below and must not change between reads.
    index = index.checkpoint()
    n_items = index.count()
    # A single scalar: customers with a basket.
    n_customers = baskets.agg(F.count_distinct("customer_id")).first()[0]
    if n_items < 2:
        spark = tx.sparkSession
        return spark.createDataFrame([], "product_a string, product_b string, support bigint, "
                                         "confidence double, lift double")
    indexed = (baskets.join(index.select("product_id", "idx"), "product_id").repartition("customer_id")
               .sortWithinPartitions("customer_id"))
    partial = indexed.select("customer_id", "idx").mapInPandas(
        _pair_counts_in_partition(n_items), PAIR_SCHEMA)
    pairs = partial.groupBy("a", "b").agg(F.sum("support").alias("support")).where(
        F.col("support") >= min_support)
    both = pairs.select("a", "b", "support").unionByName(
        pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "support"))
    ia = index.select(F.col("idx").alias("a"), F.col("product_id").alias("product_a"),
                      F.col("cnt").alias("cnt_a"))
    ib = index.select(F.col("idx").alias("b"), F.col("product_id").alias("product_b"),
                      F.col("cnt").alias("cnt_b"))
    out = both.join(ia, "a").join(ib, "b")
    # whole numbers until the one division, so that both orders of a pair have the same lift
    return out.select(
        "product_a", "product_b", F.col("support").cast("long").alias("support"),
        (F.col("support") / F.col("cnt_a")).alias("confidence"),
        (F.col("support") * n_customers / (F.col("cnt_a") * F.col("cnt_b"))).alias("lift"),
    )


BILLION = 10 ** 9


def _best_of_tile(n_items: int, width: int, n: int, held_cells: int = 2_000_000):
    """Scores every basket against ``width`` products and gives each customer's best ``n``. A
    task gets the pairs that lead to these products first and keeps them as a matrix; baskets
    stream past it. Confidences are whole numbers of 10^-18 in two parts, so sums are exact."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def run(batches):
        high, low = (np.zeros((n_items, width), dtype=np.int32) for _ in range(2))
        for batch in batches:
            basket_rows = pc.is_valid(batch.column("customer_id"))
            pairs, baskets = batch.filter(pc.invert(basket_rows)), batch.filter(basket_rows)
            if pairs.num_rows:
                a, b, whole, rest = (pairs.column(c).to_numpy(zero_copy_only=False) for c in ("a", "b", "high", "low"))
                at = a.astype(np.int64), b.astype(np.int64) % width
                high[at], low[at] = whole, rest
            rows = max(1, held_cells // width)
            for top in range(0, baskets.num_rows, rows):
                yield best(baskets.slice(top, rows), high, low)

    def summed(matrix, items):
        return sum(matrix[items[at:at + 4096]].sum(axis=0, dtype=np.int64) for at in range(0, len(items), 4096))

    def best(baskets, high, low):
        first = baskets.column("tile")[0].as_py() * width
        lists = baskets.column("items")
        items, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        scores = np.empty((baskets.num_rows, width), dtype=np.int64)
        for row, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            own = items[start:end]
            whole, rest = summed(high, own), summed(low, own)
            scores[row] = np.where(whole + rest > 0, (whole + rest // BILLION + 500) // 1000, -1)
            scores[row, own[(own >= first) & (own < first + width)] - first] = -1
        # equal scores by position, which follows the product's id
        order = scores * width + np.arange(width - 1, -1, -1)
        top = np.argpartition(order, width - min(n, width), axis=1)[:, width - min(n, width):]
        found = np.take_along_axis(scores, top, axis=1)
        row, at = np.nonzero(found >= 0)
        return pa.RecordBatch.from_arrays(
            [baskets.column("customer_id").take(pa.array(row)), pa.array((top[row, at] + first).astype(np.int32)),
             pa.array(found[row, at])], names=["customer_id", "idx", "millionths"])

    return run


def recommend_products(tx: DataFrame, n: int = 10, min_support: int = 5, tiles: int = 16,
                       cells: int = 32_000_000) -> DataFrame:
    """For each customer the ``n`` products outside their basket with the highest score: the
    summed confidence with which the basket's products lead to them, rounded to 6 places.

    A basket leads to nearly every product, so scores are not written out: there would be
    customers times products of them. The products are dealt to ``tiles`` tasks (more, if a
    task's pairs would take over ``cells``). Each scores all baskets against its own products
    and hands on the best ``n`` per customer."""
    checkpoint_root(tx.sparkSession)
    completed = tx.where(F.col("status") == "completed").select("customer_id", "product_id", "status").checkpoint()
    pairs = co_purchases(completed, min_support).select(
        "product_a", "product_b", (F.col("confidence").cast("decimal(19,18)") * BILLION).alias("share")).checkpoint()
    index = pairs.select(F.col("product_a").alias("product_id")).distinct().select(
        "product_id", (F.dense_rank().over(Window.orderBy("product_id")) - 1).cast("int").alias("idx")).checkpoint()
    n_items = index.count()
    tiles = max(tiles, -(-n_items * n_items // cells))
    width = max(1, -(-n_items // tiles))
    whole = F.floor("share")
    led = (pairs.join(index.select(F.col("product_id").alias("product_a"), F.col("idx").alias("a")), "product_a")
           .join(index.select(F.col("product_id").alias("product_b"), F.col("idx").alias("b")), "product_b")
           .select(F.call_function("div", "b", F.lit(width)).cast("int").alias("tile"), "a", "b",
                   whole.cast("int").alias("high"),
                   ((F.col("share") - whole).cast("decimal(10,9)") * BILLION).cast("int").alias("low")))
    baskets = (completed.select("customer_id", "product_id").distinct().join(index, "product_id")
               .groupBy("customer_id").agg(F.collect_list("idx").alias("items"))
               .select(F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))).alias("tile"), "customer_id", "items"))
    best = (led.unionByName(baskets, allowMissingColumns=True).repartitionById(tiles, F.col("tile"))
            .sortWithinPartitions(F.col("customer_id").asc_nulls_first())
            .mapInArrow(_best_of_tile(n_items, width, n), "customer_id string, idx int, millionths long"))
    order = Window.partitionBy("customer_id").orderBy(F.desc("millionths"), "idx")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).join(index, "idx")
            .select("customer_id", "rank", "product_id", (F.col("millionths") / 1_000_000).alias("score")))


def price_history(tx: DataFrame) -> DataFrame:
    """What each product sold for, week by week: the mean price of a completed unit and the
    units sold, each with its change from the product's last week with sales. Weeks start on
    Monday. Facts shuffle once, as one row per product and week."""
    cents = F.sum((F.col("price") * F.col("quantity") * 100).cast("long"))
    weekly = (tx.where((F.col("status") == "completed") & F.col("transaction_date").isNotNull())
              .groupBy("product_id", F.trunc("transaction_date", "week").alias("week"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("long").alias("units"), cents.alias("cents")))
    mean = F.call_function("div", F.col("cents") * 2 + F.col("units"), F.col("units") * 2)  # rounded half up
    before = Window.partitionBy("product_id").orderBy("week")
    return (weekly.withColumn("mean_price", (mean.cast("decimal(20,0)") / 100).cast("decimal(18,2)"))
            .select("product_id", "week", "orders", "units", "mean_price",
                    (F.col("mean_price") - F.lag("mean_price").over(before)).cast("decimal(18,2)").alias("price_change"),
                    (F.col("units") - F.lag("units").over(before)).alias("units_change")))
