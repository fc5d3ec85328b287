"""Column helpers: lenient parsing and exact half-up rounding."""

from pyspark.sql import functions as F

from cartlake.functions import calendar, metrics, parsing


def test_pct_rounds_exact_ties_half_up(spark):
    df = spark.createDataFrame([(1, 8), (201, 20000), (1, 3), (2, 3), (0, 5), (3, 0), (None, 4)],
                               "a long, b long")
    got = [r[0] for r in df.select(metrics.pct("a", "b")).collect()]
    # 100*201/20000 = 1.005 exactly, which a binary double would round down
    assert got == [12.5, 1.01, 33.33, 66.67, 0.0, None, None]


def test_ratio_pct_handles_signs_and_decimals(spark):
    df = spark.createDataFrame([("-1.005", "100"), ("12.345", "1000"), ("5", "0")],
                               "a string, b string")
    got = [r[0] for r in df.select(metrics.ratio_pct(F.col("a").cast("decimal(10,3)"),
                                                     F.col("b").cast("decimal(10,3)"))).collect()]
    assert got == [-1.01, 1.23, None]


def test_round_half_up_and_means(spark):
    df = spark.createDataFrame([(2.25,), (2.35,), (None,)], "x double")
    assert [r[0] for r in df.select(metrics.round_half_up("x", 1)).collect()] == [2.3, 2.4, None]
    nums = spark.createDataFrame([(1,), (2,), (2,)], "x int")
    row = nums.agg(metrics.avg_double("x").alias("m"), metrics.avg_rounded("x", 2).alias("r")).first()
    assert abs(row.m - 5 / 3) < 1e-12 and row.r == 1.67


def test_parsing_is_lenient(spark):
    df = spark.createDataFrame([("2.7", "$1.00", "2025-01-01 10:00:00"), ("-3.9", "1.005", "bad"),
                                (None, " 7 ", "2025-01-01")], "q string, p string, d string")
    rows = df.select(parsing.parse_quantity("q"), parsing.parse_decimal("p"),
                     parsing.parse_timestamp("d")).collect()
    assert [r[0] for r in rows] == [2, -3, None]
    assert [str(r[1]) if r[1] is not None else None for r in rows] == [None, "1.01", "7.00"]
    assert rows[0][2] is not None and rows[1][2] is None and rows[2][2] is None


def test_calendar_helpers():
    assert calendar.lookback_start("2025-04-01 00:00:00", 90) == "2025-01-01 00:00:00"
    assert calendar.lookback_start("2025-04-01 13:45:00", 7) == "2025-03-25 00:00:00"
    assert calendar.to_utc_text("2025-04-01T10:00:00") == "2025-04-01 10:00:00"
    assert calendar.month_bounds(2024, 12)[1].isoformat() == "2025-01-01"
