"""Schemas of raw datasets, merged over all of their records.

Every value has a kind, and a column gets the narrowest type that takes all kinds found in
it: integers widen to decimals and those to doubles, dates to timestamps, anything else to
text. One aggregate over all records does it, so a column or type of a single file counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER, DECIMAL, DATE = r"^[+-]?(0|[1-9]\d*)$", r"^[+-]?(0|[1-9]\d*)?\.\d+$", r"^\d{4}-\d{2}-\d{2}"
TIMESTAMP = DATE + r"[ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"


def _kind(text: Column, json_type: Column) -> Column:
    """The kind of one value. JSON says whether a value is a number; CSV has only text."""
    number = json_type.isNull() | (json_type != "STRING")
    return (F.when(text.isNull(), F.lit(None))
            .when(number & F.lower(text).isin("true", "false"), "boolean")
            .when(number & text.rlike(INTEGER), "integer").when(number & text.rlike(DECIMAL), "decimal")
            .when(json_type == "DOUBLE", "double")
            .when(text.rlike(DATE + "$") & text.try_cast("date").isNotNull(), "date")
            .when(text.rlike(TIMESTAMP) & text.try_cast("timestamp").isNotNull(), "timestamp").otherwise("text"))


def column_types(records: DataFrame, text_values: bool) -> DataFrame:
    """``(position, column, data_type, nullable)`` of the columns in ``records(record)``, JSON
    objects in text form. ``text_values`` says that their values come from a text format, where
    numbers are not marked. Columns stand where most records have them."""
    values = (records.select(F.posexplode(F.map_entries(F.from_json("record", "map<string,variant>"))).alias("position", "entry"))
              .select("position", F.col("entry.key").alias("column"), F.col("entry.value").cast("string").alias("text"),
                      (F.lit(None).cast("string") if text_values else F.schema_of_variant("entry.value")).alias("json_type")))
    found = values.withColumn("kind", _kind(F.col("text"), F.col("json_type"))).groupBy("column").agg(
        F.mode("position", deterministic=True).alias("position"), F.count("kind").alias("present"), F.collect_set("kind").alias("kinds"),
        F.max(F.when(F.col("kind").isin("integer", "decimal"), F.length(F.regexp_extract("text", r"^[+-]?0*(\d*)", 1)))).alias("digits"),
        F.max(F.when(F.col("kind") == "decimal", F.length(F.regexp_extract("text", r"\.(\d+)$", 1)))).alias("scale"))

    def only(*kinds: str) -> Column:
        return F.size(F.array_except("kinds", F.array(*map(F.lit, kinds)))) == 0

    scale = F.coalesce("scale", F.lit(0))
    decimal = F.format_string("decimal(%d,%d)", F.greatest(F.col("digits") + scale, F.lit(1)), scale)
    kind = (F.when(F.size("kinds") == 0, "string").when(only("boolean"), "boolean")
            .when(only("integer") & (F.col("digits") <= 18), "bigint")
            .when(only("integer", "decimal") & (F.col("digits") + scale <= 38), decimal)
            .when(only("integer", "decimal", "double"), "double")
            .when(only("date"), "date").when(only("date", "timestamp"), "timestamp").otherwise("string"))
    total = records.agg(F.count("*").alias("total"))  # one row
    return found.join(F.broadcast(total)).select(
        "position", "column", kind.alias("data_type"), (F.col("present") < F.col("total")).alias("nullable"))
