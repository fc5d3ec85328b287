"""Landing-zone validation: one verdict per file, for a whole landing zone in one job.

Input is a DataFrame of files ``(path, modification_time, length, content)``, as read
with Spark's ``binaryFile`` source or stored in a landing table. Routing, size,
extension, UTF-8 and MD5 are built-in column expressions. Parsing a file's CSV records
or JSON lines is a small Arrow-batched helper applied to each file's bytes inside the
task that holds them; the file is the unit of validation, so no file is split. Arrow
batches are capped by bytes (``spark.sql.execution.arrow.maxBytesPerBatch``), so a
Python worker holds about one batch of files, or one larger file alone.
"""

from __future__ import annotations

import csv
import io
import json
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlake.contracts import DATASETS

LARGE_FILE_BYTES = 1024 ** 3
EXPECTED_EXTENSION = {name: c.raw_format for name, c in DATASETS.items()}
CSV_DATASETS = tuple(n for n, f in EXPECTED_EXTENSION.items() if f == "csv")
JSON_DATASETS = tuple(n for n, f in EXPECTED_EXTENSION.items() if f == "json")
JSON_SAMPLE_LINES = 100


def dataset_of(path: Column) -> Column:
    """The first dataset (in contract order) whose '/name/' occurs in the path."""
    expr = None
    for name in DATASETS:
        cond = path.contains(f"/{name}/")
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def route_files(files: DataFrame) -> DataFrame:
    return files.select("path", dataset_of(F.col("path")).alias("dataset"))


def flag_large_files(files: DataFrame, limit: int = LARGE_FILE_BYTES) -> DataFrame:
    return files.select(
        "path", F.col("length").alias("size_bytes"),
        F.col("modification_time").alias("last_modified"),
        (F.col("length") > limit).alias("is_large"),
    )


def _extension(path: Column) -> Column:
    """The text after the last '.' of the path; null when there is none."""
    return F.when(path.contains("."), F.substring_index(path, ".", -1))


def _expected(dataset: Column) -> Column:
    expr = None
    for name, ext in EXPECTED_EXTENSION.items():
        expr = F.when(dataset == name, ext) if expr is None else expr.when(dataset == name, ext)
    return expr


def check_file_format(files: DataFrame) -> DataFrame:
    routed = route_files(files).where(F.col("dataset").isNotNull())
    return routed.select(
        "path", "dataset", _extension(F.col("path")).alias("extension"),
        _expected(F.col("dataset")).alias("expected"),
    ).withColumn("format_ok", F.coalesce(F.col("extension") == F.col("expected"), F.lit(False)))


def utf8_ok(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def check_file_encoding(files: DataFrame) -> DataFrame:
    return files.select("path", utf8_ok(F.col("content")).alias("utf8_ok"))


# --- per-file parsing helpers (run inside tasks, one file's bytes at a time) ---------

def csv_facts(text: str) -> tuple[list[str] | None, int]:
    """Header (first record, unquoted) and number of non-blank data records after it."""
    if not text:
        return None, 0
    csv.field_size_limit(sys.maxsize)  # one unclosed quote makes the rest of a file one field
    reader = csv.reader(io.StringIO(text, newline=""))
    header = next(reader, None)
    records = sum(1 for row in reader if row)
    return header, records


def _not_json(name: str) -> None:
    """Python reads NaN and Infinity as numbers; JSON has neither."""
    raise ValueError(name)


def strict_json(line: str) -> object:
    """The value of a line of JSON, None for anything else."""
    try:
        return json.loads(line, parse_constant=_not_json)
    except (ValueError, RecursionError):
        return None


def json_facts(text: str, required: list[str], sample: int = JSON_SAMPLE_LINES) -> tuple[int | None, int]:
    """First bad line among the first ``sample`` lines (1-based, empty lines keep their
    number) and the number of non-empty lines."""
    lines = text.strip().split("\n") if text else []
    first_bad = None
    for i, line in enumerate(lines[:sample]):
        if not line:
            continue
        record = strict_json(line)
        if not isinstance(record, dict) or any(k not in record for k in required):
            first_bad = i + 1
            break
    return first_bad, sum(1 for line in lines if line)


FILE_FACTS = T.StructType([
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("first_bad_line", T.IntegerType()),
    T.StructField("records", T.LongType()),
])


def _facts_udf(sample: int):
    """Arrow-batched helper: parse each file's bytes as its dataset's format. Files that
    are not to be parsed arrive as nulls and are not decoded."""
    required = {name: list(c.required) for name, c in DATASETS.items()}

    @F.pandas_udf(FILE_FACTS)
    def parse(dataset: pd.Series, content: pd.Series) -> pd.DataFrame:
        headers, bad, counts = [], [], []
        for name, raw in zip(dataset, content):
            header = first_bad = count = None
            if raw is not None and name is not None:
                text = bytes(raw).decode("utf-8")
                if EXPECTED_EXTENSION[name] == "csv":
                    header, count = csv_facts(text)
                else:
                    first_bad, count = json_facts(text, required[name], sample)
            headers.append(header)
            bad.append(first_bad)
            counts.append(count)
        return pd.DataFrame({"header": headers,
                             "first_bad_line": pd.array(bad, dtype="Int32"),
                             "records": pd.array(counts, dtype="Int64")})
    return parse


def file_facts(files: DataFrame, sample: int = JSON_SAMPLE_LINES,
               parse_needs_extension: bool = False) -> DataFrame:
    """Everything a verdict needs, in one scan of the bytes: routing, extension, UTF-8,
    MD5, length and the parse facts. Only routed UTF-8 files (with the right extension
    when ``parse_needs_extension``) are sent to the parser."""
    path, content = F.col("path"), F.col("content")
    dataset = dataset_of(path)
    ext = _extension(path)
    utf8 = utf8_ok(content)
    parse_it = dataset.isNotNull() & utf8
    if parse_needs_extension:
        parse_it = parse_it & F.coalesce(ext == _expected(dataset), F.lit(False))
    return files.select(
        "path", "length", "modification_time",
        dataset.alias("dataset"), ext.alias("extension"), utf8.alias("utf8"),
        F.md5(content).alias("file_hash"), F.length(content).alias("content_length"),
        _facts_udf(sample)(dataset, F.when(parse_it, content)).alias("f"),
    )


def _required_array(dataset: Column) -> Column:
    expr = None
    for name, c in DATASETS.items():
        arr = F.array(*[F.lit(x) for x in c.required])
        expr = F.when(dataset == name, arr) if expr is None else expr.when(dataset == name, arr)
    return expr


def _missing_columns() -> Column:
    return F.array_sort(F.array_except(
        _required_array(F.col("dataset")),
        F.coalesce(F.col("f.header"), F.array().cast("array<string>"))))


def check_csv_headers(files: DataFrame) -> DataFrame:
    facts = file_facts(files).where(F.col("dataset").isin(*CSV_DATASETS) & F.col("utf8"))
    missing = _missing_columns()
    return facts.select(
        "path", "dataset", missing.alias("missing"),
        ((F.size(missing) == 0) & (F.col("content_length") > 0)).alias("header_ok"),
        F.col("f.records").alias("row_count"),
    )


def check_json_fields(files: DataFrame, sample: int = JSON_SAMPLE_LINES) -> DataFrame:
    facts = file_facts(files, sample).where(
        F.col("dataset").isin(*JSON_DATASETS) & F.col("utf8"))
    return facts.select(
        "path", "dataset", F.col("f.first_bad_line").isNull().alias("fields_ok"),
        F.col("f.first_bad_line").alias("first_bad_line"),
        F.col("f.records").alias("row_count"),
    )


def _with_originals(hashed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Adds ``duplicate_of``: the ledger's original for a known hash, else the earliest
    (modification_time, path) with the same hash when that is another file. A window over
    per-file rows (path, time, hash), so the bytes are read once and never shuffled."""
    first = F.min(F.struct("modification_time", "path")).over(Window.partitionBy("file_hash"))
    known = ledger.select("file_hash", F.col("original_path").alias("_ledger_path"))
    out = hashed.withColumn("_first", first.getField("path")).join(known, "file_hash", "left")
    return out.withColumn("duplicate_of", F.coalesce(
        F.col("_ledger_path"), F.when(F.col("path") != F.col("_first"), F.col("_first"))))


def find_duplicate_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """MD5 of each file's bytes; a hash already in the ledger points at its original,
    otherwise the earliest (modification_time, path) with that hash is the original."""
    hashed = files.select("path", "modification_time", F.md5("content").alias("file_hash"))
    return _with_originals(hashed, ledger).select(
        "path", "file_hash", F.col("duplicate_of").isNotNull().alias("is_duplicate"),
        "duplicate_of",
    )


VERDICT_COLUMNS = ("path", "dataset", "valid", "errors", "warnings", "size_bytes",
                   "last_modified", "is_large", "row_count", "file_hash", "duplicate_of")


def validate_files(files: DataFrame, ledger: DataFrame, large_limit: int = LARGE_FILE_BYTES,
                   sample: int = JSON_SAMPLE_LINES) -> DataFrame:
    """One verdict per file. Unknown dataset, wrong extension or non-UTF-8 bytes end the
    checks with one error; otherwise schema and duplicate errors accumulate."""
    facts = _with_originals(file_facts(files, sample, parse_needs_extension=True), ledger)
    is_csv = F.col("dataset").isin(*CSV_DATASETS)
    missing = _missing_columns()
    csv_ok = (F.size(missing) == 0) & (F.col("content_length") > 0)
    json_ok = F.col("f.first_bad_line").isNull()
    schema_ok = F.when(is_csv, csv_ok).otherwise(json_ok)
    schema_error = F.when(is_csv, F.when(~csv_ok, F.when(
        F.size(missing) > 0,
        F.concat(F.lit("missing required columns: "), F.array_join(missing, ", ")))
        .otherwise(F.lit("empty CSV file")))).otherwise(F.when(~json_ok, F.format_string(
            "line %d is not a JSON object with every required field", F.col("f.first_bad_line"))))
    joined = facts.withColumns({"_schema_ok": schema_ok, "_schema_error": schema_error,
                                "_rows": F.col("f.records")})

    unknown = F.col("dataset").isNull()
    bad_ext = ~unknown & ~F.coalesce(F.col("extension") == _expected(F.col("dataset")),
                                      F.lit(False))
    bad_utf8 = ~unknown & ~bad_ext & ~F.col("utf8")
    stopped = unknown | bad_ext | bad_utf8
    early_error = (
        F.when(unknown, F.lit("unknown dataset: path names none of "
                              + ", ".join(DATASETS)))
        .when(bad_ext, F.format_string("invalid file format: .%s, expected .%s",
                                       F.col("extension"), _expected(F.col("dataset"))))
        .when(bad_utf8, F.lit("content is not valid UTF-8"))
    )
    dup_error = F.when(F.col("duplicate_of").isNotNull(),
                       F.concat(F.lit("duplicate of "), F.col("duplicate_of")))
    errors = F.when(stopped, F.array(early_error)).otherwise(
        F.array_compact(F.array(F.col("_schema_error"), dup_error)))
    is_large = F.col("length") > large_limit
    warnings = F.when(is_large, F.array(F.format_string(
        "file is %d bytes, above %d; process with a distributed job", F.col("length"),
        F.lit(large_limit)))).otherwise(F.array().cast("array<string>"))
    return joined.select(
        "path", "dataset",
        (F.size(errors) == 0).alias("valid"),
        errors.alias("errors"),
        warnings.alias("warnings"),
        F.col("length").alias("size_bytes"),
        F.col("modification_time").alias("last_modified"),
        is_large.alias("is_large"),
        F.when(~stopped & F.col("_schema_ok"), F.col("_rows")).cast("long").alias("row_count"),
        F.when(~stopped & F.col("duplicate_of").isNull(), F.col("file_hash")).alias("file_hash"),
        F.when(~stopped, F.col("duplicate_of")).alias("duplicate_of"),
    )


def new_ledger_rows(verdicts: DataFrame, ledger: DataFrame, recorded_at: Column) -> DataFrame:
    """Hashes of valid files that the ledger does not hold yet, one per hash."""
    fresh = verdicts.where(F.col("valid") & F.col("file_hash").isNotNull()).select(
        "file_hash", F.col("path").alias("original_path"))
    w = Window.partitionBy("file_hash").orderBy("original_path")
    fresh = fresh.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return fresh.join(ledger.select("file_hash"), "file_hash", "left_anti").select(
        "file_hash", "original_path", recorded_at.alias("recorded_at"))


def quarantine_files(verdicts: DataFrame) -> DataFrame:
    """Rejected files with their reasons."""
    return verdicts.where(~F.col("valid")).select("path", "dataset", "errors")
