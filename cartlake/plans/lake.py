"""A lake snapshot: lazily read raw tables and the cleaned views derived from them.

``root`` is a folder with one Parquet table per raw dataset (``transactions.parquet``
and so on). Cleaned views are lazy DataFrames computed from the raw tables, unless
``processed`` names a processed zone written by the cleaning jobs; then they are read
from there, and lookbacks prune its day partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cartlake.contracts import CLEAN_TRANSACTIONS_SCHEMA, DATASETS
from cartlake.functions.calendar import DEFAULT_AS_OF
from cartlake.operators import cleaning
from cartlake.operators.records import typed
from cartlake.session import use_utc
from cartlake.sources.tables import read_table
from cartlake.sources.versions import VersionedTables


@dataclass
class Lake:
    spark: SparkSession
    root: str
    as_of: str = DEFAULT_AS_OF
    processed: str | None = None
    loaded: str | None = None

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def raw(self, name: str) -> DataFrame:
        if self.loaded and name in DATASETS:
            table = VersionedTables(self.spark, self.loaded).read(name)
            if table is None:
                raise LookupError(f"no file of {name} has been loaded into {self.loaded}")
            # transactions are cleaned from text
            return table if name == "transactions" else typed(table, DATASETS[name])
        return read_table(self.spark, self.root, name)

    # cleaned views, each the output of the matching cleaning job
    def _stored(self, name: str, schema=None) -> DataFrame | None:
        """The table ``name`` of the processed zone (as the full refresh writes it under
        ``<zone>/processed``), or None when there is no zone or no such table."""
        if not self.processed:
            return None
        path = f"{self.processed.rstrip('/')}/{name}"
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def transactions(self) -> DataFrame:
        stored = self._stored("transactions", CLEAN_TRANSACTIONS_SCHEMA)
        if stored is not None:
            return stored
        return cleaning.clean_transactions(self.raw("transactions"), self.as_of)

    def products(self) -> DataFrame:
        stored = self._stored("products")
        return stored if stored is not None else cleaning.conform_products(self.raw("products"))

    def clickstream(self) -> DataFrame:
        stored = self._stored("clickstream")
        return stored if stored is not None else \
            cleaning.conform_clickstream(self.raw("clickstream"))

    def reviews(self) -> DataFrame:
        stored = self._stored("reviews")
        return stored if stored is not None else cleaning.conform_reviews(self.raw("reviews"))


PROCESSED_ZONE_SETTING = "cartlake.processedZone"
LOADED_ZONE_SETTING = "cartlake.loadedZone"


def open_lake(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
              processed: str | None = None, loaded: str | None = None) -> Lake:
    """A lake over ``root``. Cleaned tables come from ``processed`` when given, else from
    the session setting ``cartlake.processedZone`` when set, else from the raw tables. Raw
    tables come from ``loaded`` (or the setting ``cartlake.loadedZone``), where landing files
    have been loaded, else from ``root``."""
    if processed is None:
        processed = spark.conf.get(PROCESSED_ZONE_SETTING, None) or None
    if loaded is None:
        loaded = spark.conf.get(LOADED_ZONE_SETTING, None) or None
    return Lake(spark, root, as_of, processed, loaded)
