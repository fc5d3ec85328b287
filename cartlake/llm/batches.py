"""How texts travel to Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = "4m"


def small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session from now on sends rows to Python in batches of about
    ``BATCH_BYTES``. Spark and Python each hold a batch several times over, and the usual ten
    thousand rows are too much of an executor's memory where rows are whole texts."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def joined_batches(make):
    """``make`` with its many small batches joined into fewer large ones."""

    def joined(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in make(rows):
            held.append(batch)
            count += batch.num_rows
            if count >= 50_000:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
                held, count = [], 0
        if held:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]

    return joined
