"""The forecast against what was really sold."""

from pyspark.sql import functions as F

from cartlake.operators.demand import forecast_demand
from cartlake.plans import reports
from cartlake.plans.lake import open_lake

AS_OF = "2025-03-02 00:00:00"


def test_forecast_is_as_good_as_the_last_month(spark, sf001):
    tx = open_lake(spark, sf001).transactions()
    really = (tx.where(f"status = 'completed' and transaction_date >= '{AS_OF}' and transaction_date < '2025-04-01'")
              .groupBy("product_id").agg(F.sum("quantity").alias("really")))
    rows = reports.forecast_demand(spark, sf001).join(really, "product_id", "left").na.fill(0, ["really"])
    forecast, naive, n = rows.agg(F.sum(F.abs(F.col("forecast_units") - F.col("really"))),
                                  F.sum(F.abs(F.col("sold_30d") - F.col("really"))), F.count("*")).first()
    print(f"error {forecast} against {naive} over {n} products")
    assert n == open_lake(spark, sf001).products().count() and forecast <= naive
    assert rows.where("forecast_units is null or forecast_units < 0 or reorder_units < forecast_units - stock").isEmpty()


def test_later_sales_do_not_count(spark, sf0001):
    lake = open_lake(spark, sf0001)
    tx, catalog = lake.transactions(), lake.products()
    known = tx.where(f"transaction_date < '{AS_OF}'")
    assert sorted(forecast_demand(tx, catalog, AS_OF).collect()) == sorted(forecast_demand(known, catalog, AS_OF).collect())
    nothing = forecast_demand(tx.limit(0), catalog, AS_OF)
    assert nothing.count() == catalog.count() and nothing.where("forecast_units <> 0 or reorder_units <> 0").isEmpty()
