"""A small filter for what occurs often: hashes are counted in cells, and the cells that
reach a count are kept as a bitmap. Hashes that share a cell only look more frequent, so the
filter lets nothing frequent go, whatever its size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 26  # 8 MB as a bitmap
_PART = 1 << 15  # cells in one row of Spark's bitmap functions


def check_cells(cells: int) -> None:
    if cells <= 0 or cells % _PART:
        raise ValueError(f"the number of cells must be a multiple of {_PART}")


def cells_of(hashes: np.ndarray, cells: int) -> np.ndarray:
    """The cell of each hash; the low bits of hashes also choose partitions and are not used."""
    return (hashes >> np.uint64(20)) % np.uint64(cells)


def frequent_cells(counts: DataFrame, min_counts: list[int], cells: int) -> list[np.ndarray]:
    """For each of ``min_counts`` the bitmap of cells whose counts in ``counts(cell, n)`` add
    up to it. The driver gets an eighth of ``cells`` in bytes for each at most."""
    summed = counts.groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= min(min_counts))
    parts = (summed.select((F.col("cell") + 1).alias("cell"), "n")  # Spark numbers bits from 1
             .groupBy(F.bitmap_bucket_number("cell").alias("part"))
             .agg(*[F.expr(f"bitmap_construct_agg(bitmap_bit_position(cell)) filter (where n >= {count})")
                    .alias(f"bits{i}") for i, count in enumerate(min_counts)]).collect())
    bitmaps = np.zeros((len(min_counts), cells // _PART, _PART // 8), np.uint8)
    for part in parts:
        for i, bitmap in enumerate(bitmaps):
            bitmap[part["part"] - 1] = np.frombuffer(part[f"bits{i}"], np.uint8)
    return [bitmap.ravel() for bitmap in bitmaps]


def is_frequent(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each hash lies in a frequent cell."""
    cells = cells_of(hashes, 8 * len(bitmap))
    return (bitmap[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
