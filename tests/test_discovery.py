"""Schemas merged over all records."""

import json

from cartlake.operators.discovery import column_types
from cartlake.plans import etl


def _types(spark, records, text_values):
    rows = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    return {r.column: (r.data_type, r.nullable) for r in column_types(rows, text_values).collect()}


def test_one_value_widens_a_column(spark):
    records = [{"n": str(i), "m": str(i), "day": "2025-01-02", "at": "2025-01-02", "code": "007", "ok": "true"} for i in range(200)]
    records[150] |= {"n": "12345.25", "at": "2025-01-02 10:00:00", "late": "x", "ok": None}
    assert _types(spark, records, True) == {
        "n": ("decimal(7,2)", False), "m": ("bigint", False), "day": ("date", False), "at": ("timestamp", False),
        "code": ("string", False), "ok": ("boolean", True), "late": ("string", True)}


def test_json_text_is_no_number(spark):
    records = [{"a": "1", "b": 1, "c": 1.5, "d": [1], "e": None, "f": True}, {"a": "2", "b": 2e300, "c": 2, "d": {}, "f": "x"}]
    assert _types(spark, records, False) == {
        "a": ("string", False), "b": ("double", False), "c": ("decimal(2,1)", False), "d": ("string", False),
        "e": ("string", True), "f": ("string", False)}


def test_views_hold_every_record(spark, sf001):
    columns = [r.column for r in etl.discover_table(spark, sf001, "products").collect()]
    view = spark.table("raw_products")
    assert view.columns == [*columns, "source_file"] and view.where("price > 0").count() > 0
    assert {"product_id", "name", "stock"} <= set(columns)
    assert spark.table("raw_products_malformed").columns == ["path", "record_number", "text"]
    assert etl.discover_table(spark, sf001, "reviews").count() >= 6
