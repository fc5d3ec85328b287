"""Values at the edge of what the cleaning, loading and checking jobs accept."""

import pytest
from pyspark.sql import functions as F

from cartlake.functions import parse_quantity, ratio_pct, to_utc_text
from cartlake.functions.metrics import avg_rounded
from cartlake.operators import cleaning, landing, quality, sales
from cartlake.sources import files


def test_quantity_is_truncated_not_rounded(spark):
    df = spark.createDataFrame([("2.9999999",), ("-1.9999999",), ("3.0",), ("x",)], "q string")
    assert [r[0] for r in df.select(parse_quantity("q")).collect()] == [2, -1, 3, None]


def test_means_and_rates_are_rounded_once(spark):
    df = spark.createDataFrame([("0.0049995",)], "v string").select(F.col("v").cast("decimal(12,7)").alias("v"))
    values = spark.range(10_000).select(F.when(F.col("id") < 5, 9.999).otherwise(0).cast("decimal(10,6)").alias("v"))
    assert df.count() == 1
    assert values.agg(avg_rounded(F.col("v"), 2)).first()[0] == 0.0  # the mean is 0.0049995
    before, after = 100 * 42 / 2831, 100 * 118 / 1050
    got = spark.range(1).select(ratio_pct(F.lit(after - before), F.lit(before))).first()[0]
    assert got == pytest.approx(657.50, abs=0.001)


def test_offsets_in_as_of_are_honoured():
    assert to_utc_text("2025-04-01T00:00:00+02:00") == "2025-03-31 22:00:00"
    assert to_utc_text("2025-04-01") == to_utc_text("2025-04-01T00:00:00Z") == "2025-04-01 00:00:00"


def test_csv_export_keeps_padding(spark, tmp_path):
    rows = [(" c 1 ", 1), ("", 2), (None, 3), ('a "b", c', 4)]
    files.write_csv(spark.createDataFrame(rows, "name string, n int"), str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("*.csv"))
    assert " c 1 ,1\n" in text


def test_catalog_numbers_out_of_range_become_null(spark):
    row = ("p1", "Kettle", "Home", "Acme", 1e12, 2**40, 1000.0, 4.5, 2**40, True)
    df = spark.createDataFrame([row], "product_id string, name string, category string, brand string, price double, "
                               "stock long, weight_kg double, rating double, review_count long, is_active boolean")
    got = cleaning.conform_products(df).first()
    assert (got.price, got.stock, got.weight_kg, got.review_count) == (None,) * 4 and float(got.rating) == 4.5


def test_late_arrivals_take_files_without_a_date(spark):
    df = spark.createDataFrame([("raw/x.csv", "2025-01-01 00:00:00")], "source_file string, transaction_date string")
    assert sales.late_arrivals(df).first().landing_date is None


def test_long_csv_fields_and_strict_json():
    assert landing.csv_facts('a,b\n1,"' + "x" * 200_000)[0] == ["a", "b"]
    assert landing.json_facts('{"a": 1}\n{"a": NaN}', ["a"])[0] == 2
    assert landing.json_facts('{"a": 1}\n' + "[" * 100_000, ["a"])[0] == 2


def test_a_missing_column_fails_only_its_own_check(spark):
    tx = spark.range(200).select(
        F.col("id").cast("string").alias("transaction_id"), F.lit("c").alias("customer_id"), F.lit("p").alias("product_id"),
        F.lit(1.0).alias("total_amount"), F.lit("2025-03-31 12:00:00").cast("timestamp").alias("transaction_date"))
    products = spark.range(20).select(F.col("id").cast("string").alias("product_id"), F.lit("n").alias("name"),
                                      F.lit("c").alias("category"))
    rows = quality.quality_suite(tx, products).collect()
    assert len(rows) == 13
    assert [r.asDict().get("column", r[2]) for r in rows if not r.passed] == ["price"]
