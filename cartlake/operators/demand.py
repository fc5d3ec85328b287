"""Demand of each product in the coming days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.calendar import as_of_lit, shift

HALF_LIFE = 30  # days after which a sale counts half


def forecast_demand(tx: DataFrame, products: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Per product, the units expected to sell in the ``days`` from ``as_of`` on and what has to
    be reordered for them.

    A product's own rate is its units a day, recent days weighing more. Much of the difference
    between products is chance, all the more the fewer units they sell. So each rate is drawn
    towards the mean of all products by the share of the variance that chance explains. Sales
    from ``as_of`` on are never looked at."""
    end = as_of_lit(as_of)
    sold = tx.where((F.col("status") == "completed") & (F.col("transaction_date") < end))
    age = F.floor((F.unix_seconds(end) - F.unix_seconds("transaction_date") - 1) / 86_400).cast("int")
    # whole units per product and day are added up first, so sums don't depend on their order
    daily = sold.groupBy("product_id", age.alias("age")).agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") ** 2).alias("squares"))
    weight = F.pow(F.lit(0.5), F.col("age") / HALF_LIFE)
    own = daily.groupBy("product_id").agg(
        F.sum(weight * F.col("units")).alias("weighted"), F.sum(weight * weight * F.col("squares")).alias("noise"),
        F.max("age").alias("oldest"))
    recent = (sold.where(F.col("transaction_date") >= F.lit(shift(as_of, days=-days)).cast("timestamp"))
              .groupBy("product_id").agg(F.sum("quantity").cast("long").alias("sold")))
    catalog = (products.select("product_id", "stock").join(own, "product_id", "left").join(recent, "product_id", "left")
               .select("product_id", "stock", "oldest", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("weighted", "noise", "sold")]))
    # one row: the days on record, the products' mean and variance, and the part that is chance
    every = catalog.agg(F.max("oldest").alias("oldest"), F.avg("weighted").alias("mean"),
                        F.var_pop("weighted").alias("variance"), F.avg("noise").alias("chance"))
    observed = F.aggregate(F.sequence(F.lit(0), F.coalesce("oldest", F.lit(0))), F.lit(0.0),
                           lambda total, day: total + F.pow(F.lit(0.5), day / HALF_LIFE))
    every = every.select("mean", observed.alias("observed"), F.when(F.col("variance") > F.col("chance"), 1 - F.col("chance") / F.col("variance"))
                         .otherwise(0.0).alias("trust"))
    expected = (F.col("mean") + F.col("trust") * (F.col("weighted") - F.col("mean"))) / F.col("observed") * days
    return (catalog.drop("oldest").join(F.broadcast(every)).withColumn("forecast_units", F.round(F.greatest(expected, F.lit(0.0)), 3))
            .select("product_id", "stock", F.col("sold").alias("sold_30d"), "forecast_units",
                    F.greatest(F.ceil(F.col("forecast_units") - F.coalesce("stock", F.lit(0))), F.lit(0)).cast("long").alias("reorder_units")))
