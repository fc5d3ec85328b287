"""Which web session led to an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.session import checkpoint_root


def _bucket(at: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(at)) / (seconds * 1_000_000))


def latest_events(orders: DataFrame, events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """``orders(key, at, order)`` with ``event``, the greatest of ``events(key, at, event)`` of
    the same key at or before the order, or null. ``event`` is a struct that begins with ``at``.

    A window over all rows of a key would put a busy one on one task. Windows therefore run
    per key and bucket of time, and what happened before a bucket comes from one row for each."""
    checkpoint_root(orders.sparkSession)
    moments = (events.select("key", "at", "event").unionByName(orders.select("key", "at", "order"), allowMissingColumns=True)
               .withColumn("bucket", _bucket("at", bucket_seconds)).checkpoint())
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (moments.groupBy("key", "bucket").agg(F.max("event").alias("latest"))
              .select("key", "bucket", F.max("latest").over(earlier).alias("before")))
    so_far = Window.partitionBy("key", "bucket").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (moments.withColumn("own", F.max("event").over(so_far)).where("order is not null")
            .join(before, ["key", "bucket"]).select("key", "at", "order", F.coalesce("own", "before").alias("event")))


def attribute_orders(tx: DataFrame, clicks: DataFrame, days: int = 7) -> DataFrame:
    """Every completed, dated order with the session of its customer's latest event before it,
    at most ``days`` x 24 hours earlier, and where and on which device that session began."""
    orders = tx.where((F.col("status") == "completed") & F.col("transaction_date").isNotNull()).select(
        F.col("customer_id").alias("key"), F.col("transaction_date").alias("at"),
        F.struct("transaction_id", "total_amount").alias("order"))
    events = (clicks.where("customer_id is not null").groupBy(F.col("customer_id").alias("key"), F.col("timestamp").alias("at"))
              .agg(F.min("session_id").alias("session_id")).select("key", "at", F.struct("at", "session_id").alias("event")))
    recent = F.unix_micros("at") - F.unix_micros("event.at") <= days * 86_400_000_000
    credited = latest_events(orders, events).withColumn("event", F.when(recent, F.col("event")))
    # stored first, so that a session with very many orders can be split over tasks in the join
    entries = (clicks.groupBy("session_id").agg(F.min(F.struct("timestamp", "page", "device")).alias("entry")).checkpoint())
    return (credited.select("order.transaction_id", F.col("key").alias("customer_id"), F.col("at").alias("transaction_date"),
                            "order.total_amount", "event.session_id", F.col("event.at").alias("last_event_at"))
            .join(entries, "session_id", "left")
            .select("transaction_id", "customer_id", "transaction_date", "total_amount", "session_id", "last_event_at",
                    F.col("entry.page").alias("entry_page"), F.col("entry.device").alias("device")))
