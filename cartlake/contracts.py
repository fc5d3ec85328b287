"""Dataset contracts: one declared schema per retail dataset, with the columns a landing
file must carry, the key, the raw format and the partition grain."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class DatasetContract:
    name: str
    raw_format: str                      # 'csv' or 'json' (JSON Lines)
    schema: T.StructType                 # declared (processed-zone) types
    required: tuple[str, ...]            # names a landing file must contain
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    timestamp_formats: dict[str, str] = field(default_factory=dict)


_SIMPLE_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def schema_of(spec: str) -> T.StructType:
    """'a string, b decimal(10,2)' -> StructType, without needing a session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_name = part.strip().split(None, 1)
        m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", type_name.strip())
        dtype = T.DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE_TYPES[type_name.strip()]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


TRANSACTIONS = DatasetContract(
    name="transactions",
    raw_format="csv",
    schema=schema_of(
        "transaction_id string, customer_id string, product_id string, quantity int, "
        "price decimal(10,2), total_amount decimal(10,2), transaction_date timestamp, "
        "status string"
    ),
    required=("transaction_id", "customer_id", "product_id", "quantity", "price",
              "total_amount", "transaction_date", "status"),
    key=("transaction_id",),
    partition_by=("year", "month", "day"),
    timestamp_formats={"transaction_date": "yyyy-MM-dd HH:mm:ss"},
)

PRODUCTS = DatasetContract(
    name="products",
    raw_format="json",
    schema=schema_of(
        "product_id string, name string, category string, brand string, price double, "
        "stock bigint, weight_kg double, rating double, review_count bigint, is_active boolean"
    ),
    required=("product_id", "name", "category", "brand", "price", "stock"),
    key=("product_id",),
)

CLICKSTREAM = DatasetContract(
    name="clickstream",
    raw_format="json",
    schema=schema_of(
        "session_id string, customer_id string, event_type string, page string, "
        "timestamp timestamp, device string, browser string, ip_address string, "
        "user_agent string"
    ),
    required=("session_id", "customer_id", "event_type", "page", "timestamp", "device"),
    partition_by=("year", "month", "day", "hour"),
)

REVIEWS = DatasetContract(
    name="reviews",
    raw_format="csv",
    schema=schema_of(
        "review_id string, product_id string, customer_id string, rating int, "
        "review_text string, review_date date, verified_purchase boolean, helpful_votes int"
    ),
    required=("review_id", "product_id", "customer_id", "rating", "review_text", "review_date"),
    key=("review_id",),
    partition_by=("year", "month"),
)

# Routing order matters: the first dataset whose '/name/' occurs in a path wins.
DATASETS: dict[str, DatasetContract] = {
    c.name: c for c in (TRANSACTIONS, PRODUCTS, CLICKSTREAM, REVIEWS)
}

RAW_TRANSACTION_COLUMNS = TRANSACTIONS.required
RAW_TRANSACTIONS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_TRANSACTION_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)

# The cleaned transaction table as stored in the processed zone, partitioned by
# year, month and day of transaction_date.
CLEAN_TRANSACTIONS_SCHEMA = schema_of(
    "transaction_id string, customer_id string, product_id string, quantity int, "
    "price decimal(10,2), total_amount decimal(21,2), transaction_date timestamp, "
    "status string, processing_timestamp timestamp, processing_date date, "
    "revenue_category string, transaction_hour int, day_of_week int, is_weekend boolean, "
    "year int, month int, day int"
)
