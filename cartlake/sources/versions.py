"""Tables that change together.

A versioned folder holds Parquet data files and, under ``_versions``, one small file per
version that names the files of every table. A version appears by one atomic rename, so
readers see all tables as they were before a change or all as they are after it, also when a
writer stops halfway. Data files never change once written; those of old versions stay until
a retention job deletes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.files import write_partitioned


class VersionedTables:
    """The tables under ``root`` as of the newest version when this object was made."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(self.root).getFileSystem(self._conf)
        self.version, self._tables = 0, {}
        folder = self._path(f"{self.root}/_versions")
        if self._fs.exists(folder):
            names = [status.getPath().getName() for status in self._fs.listStatus(folder)]
            self.version = max((int(name[:-5]) for name in names if name.endswith(".json")), default=0)
        if self.version:
            file = self._fs.open(self._version_file(self.version))
            try:
                text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
            finally:
                file.close()
            self._tables = json.loads(text)

    def _path(self, path: str):
        return self._hadoop.fs.Path(path)

    def _version_file(self, version: int):
        return self._path(f"{self.root}/_versions/{version:012d}.json")

    def names(self) -> list[str]:
        return sorted(self._tables)

    def paths(self, name: str) -> list[str]:
        """The folders and files that hold the table."""
        return self._tables[name]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame | None:
        """The table, or None where this version has none of that name. Files tell the schema
        unless it is given; a partitioned table without rows has none."""
        if name not in self._tables:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*self._tables[name])

    def stage(self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows that no reader sees before :meth:`commit` names their folder."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        write_partitioned(rows, path, partition_by)
        return path

    def commit(self, replace: dict[str, list[str]] | None = None,
               append: dict[str, list[str]] | None = None) -> VersionedTables:
        """Make one new version: tables in ``replace`` consist of the given paths from now on,
        those in ``append`` have them added, all others stay. Fails, and changes nothing, if
        another writer has made a version since this object was opened."""
        tables = self._tables | (replace or {})
        for name, paths in (append or {}).items():
            tables[name] = [*tables.get(name, []), *paths]
        draft = self._path(f"{self.root}/_versions/{uuid.uuid4().hex}.draft")
        file = self._fs.create(draft)
        try:
            file.write(bytearray(json.dumps(tables, indent=1).encode()))
        finally:
            file.close()
        kind = getattr(self._hadoop.fs, "Options$Rename")
        no_overwrite = self.spark.sparkContext._gateway.new_array(kind, 1)
        no_overwrite[0] = kind.NONE
        context = self._hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(draft, self._version_file(self.version + 1), no_overwrite)
        return VersionedTables(self.spark, self.root)
