"""Records of landing files: one row per CSV record or JSON line, numbered within its file.

A record becomes one JSON object in text form, whatever its file's format and column order.
Files are parsed whole inside tasks; their records leave in small batches.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.contracts import DATASETS, DatasetContract
from cartlake.operators.landing import strict_json

_BATCH = 10_000
_RECORD = pa.schema({"path": pa.string(), "dataset": pa.string(), "record_number": pa.int64(),
                     "record": pa.string(), "malformed": pa.string()})


def csv_records(text: str) -> Iterator[tuple[str | None, str | None]]:
    """``(record, None)`` or ``(None, text)`` of each record after the header. A record with
    more or fewer fields than the header is malformed; an empty field is null."""
    csv.field_size_limit(sys.maxsize)
    rows = csv.reader(io.StringIO(text, newline=""))
    header = next(rows, [])
    for row in rows:
        if len(row) == len(header):
            yield json.dumps({name: value or None for name, value in zip(header, row)}), None
        elif row:
            yield None, json.dumps(row, ensure_ascii=False)


def json_records(text: str, required: tuple[str, ...]) -> Iterator[tuple[str | None, str | None]]:
    """The same for each non-empty line. A line is malformed unless it is one strict JSON
    object with every required key."""
    for line in text.strip().split("\n"):
        if line:
            record = strict_json(line)
            if isinstance(record, dict) and all(key in record for key in required):
                yield json.dumps(record), None
            else:
                yield None, line


def file_records(files: DataFrame, any_object: bool = False) -> DataFrame:
    """``(path, dataset, record_number, record, malformed)`` of every record of
    ``files(path, dataset, content)``, UTF-8 files of known datasets. Records are numbered
    from 1; blank lines have no number. One of ``record`` and ``malformed`` is null.
    ``any_object`` takes JSON objects without the dataset's required keys, too."""
    contracts = {name: (c.raw_format, () if any_object else c.required) for name, c in DATASETS.items()}

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for path, dataset, content in zip(*(batch.column(i) for i in range(3))):
                path, dataset, text = path.as_py(), dataset.as_py(), content.as_py().decode()
                kind, required = contracts[dataset]
                records = csv_records(text) if kind == "csv" else json_records(text, required)
                held = []
                for number, (record, malformed) in enumerate(records, 1):
                    held.append((path, dataset, number, record, malformed))
                    if len(held) == _BATCH:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), _RECORD)], schema=_RECORD)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*held), _RECORD)], schema=_RECORD)

    return files.select("path", "dataset", "content").mapInArrow(
        batches, "path string, dataset string, record_number long, record string, malformed string")


def raw_table(records: DataFrame, contract: DatasetContract) -> DataFrame:
    """A dataset's well-formed records as columns, with their file and number. CSV values
    stay text; JSON values have the declared types, and one of another type is null."""
    fields = [T.StructField(f.name, T.StringType()) if contract.raw_format == "csv" else f
              for f in contract.schema.fields]
    return (records.where((F.col("dataset") == contract.name) & F.col("record").isNotNull())
            .select(F.from_json("record", T.StructType(fields)).alias("r"),
                    F.col("path").alias("source_file"), "record_number")
            .select("r.*", "source_file", "record_number"))


def typed(raw: DataFrame, contract: DatasetContract) -> DataFrame:
    """A raw table's text columns in the declared types; text that does not fit is null."""
    kinds = {f.name: f.dataType for f in contract.schema.fields}
    return raw.select(*[F.col(f.name).try_cast(kinds[f.name]).alias(f.name)
                        if f.name in kinds and kinds[f.name] != f.dataType else f.name for f in raw.schema.fields])
