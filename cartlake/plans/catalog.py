"""A catalog that outlives its session: the lake's tables and saved reports, registered in
files of the lake's own folder, without a database."""

from __future__ import annotations

import json
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartlake.plans.etl import DAY_PARTS
from cartlake.plans.lake import open_lake
from cartlake.session import use_utc, work_path
from cartlake.sources.versions import VersionedTables

REGISTER = "_register"
_ENTRIES = "name string, kind string, definition string, place int"
SAVED_REPORTS = {name: files("cartlake.plans").joinpath("saved_reports", f"{name}.sql").read_text()
                 for name in ("daily_kpis", "top_products", "conversion_funnel", "customer_ltv")}


def _entries(tables: VersionedTables) -> dict[str, tuple[str, str]]:
    """Kind and definition of every entry by name, in the order in which they were first saved."""
    stored = tables.read(REGISTER)  # one row per table or report
    return {row["name"]: (row["kind"], row["definition"]) for row in stored.orderBy("place").collect()} if stored else {}


def save_entries(spark: SparkSession, folder: str, tables: dict[str, tuple[DataFrame, Sequence[str]]] | None = None,
                 reports: dict[str, str] | None = None) -> None:
    """Store ``tables``, rows and partition columns by name, and ``reports``, Spark SQL over the
    folder's tables by name. An entry of the same name is replaced. Data and register change
    in one step."""
    store = VersionedTables(spark, folder)
    entries, new = _entries(store), {}
    for name, (rows, partition_by) in (tables or {}).items():
        new[name] = [store.stage(name, rows, partition_by)]
        entries[name] = ("table", rows.schema.json())
    for name, query in (reports or {}).items():
        entries[name] = ("report", query)
    rows = [(name, kind, definition, place) for place, (name, (kind, definition)) in enumerate(entries.items())]
    new[REGISTER] = [store.stage(REGISTER, spark.createDataFrame(rows, _ENTRIES).coalesce(1))]
    store.commit(replace=new)


def restore_entries(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Make every table and report of the folder a view of this session, and return them by
    name. Reports can use tables and the reports saved before them."""
    use_utc(spark)
    store, found = VersionedTables(spark, folder), {}
    entries = _entries(store)
    for name, (kind, definition) in sorted(entries.items(), key=lambda entry: entry[1][0] == "report"):
        if kind == "table":
            schema = T.StructType.fromJson(json.loads(definition))
            found[name] = store.read(name, schema).select(*schema.names)
        else:
            found[name] = spark.sql(definition)
        found[name].createOrReplaceTempView(name)
    return found


def restore_catalog(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store the lake's tables and standard reports in ``folder``, restore them in a new session
    from that folder alone, and list what each returns there."""
    lake, folder = open_lake(spark, root), folder or work_path(spark, "catalog")
    tables = {"transactions": (lake.transactions(), DAY_PARTS)} | {
        name: (lake.raw(name), ()) for name in ("products", "clickstream", "reviews")}
    save_entries(spark, folder, tables, SAVED_REPORTS)
    restored, entries = restore_entries(spark.newSession(), folder), _entries(VersionedTables(spark, folder))
    rows = [(name, entries[name][0], sorted(found.columns), found.count()) for name, found in restored.items()]
    return spark.createDataFrame(rows, "name string, kind string, columns array<string>, row_count bigint")
