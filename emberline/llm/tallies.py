"""Sums of fixed-size arrays over whole tables, for models that learn from all texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Numbers in a slice; each slice is summed by one task.
SLICE = 1 << 14


def summed(df: DataFrame, size: int, tally: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum over all partitions of `tally`, which turns a partition into `size` whole numbers.

    Each partition's array is cut into slices that are added up in parallel,
    so what a task or the driver holds depends on `size` alone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tally(batches).astype(np.int64)
        for k in range(0, size, SLICE):
            if (part := whole[k : k + SLICE]).any():
                small = part.astype(np.int32) if np.abs(part).max() < 2**31 else part
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([small.tobytes()]), pa.array([small.itemsize])], names=["at", "part", "width"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for k, part, width in zip(*(c.to_pylist() for c in b.columns), strict=True):
                sums[k] = sums.get(k, 0) + np.frombuffer(part, f"<i{width}").astype(np.int64)
        for k, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([total.tobytes()])], names=["at", "part"])

    parts = df.mapInArrow(count, "at long, part binary, width long").repartition(-(-size // SLICE), "at")
    out = np.zeros(size, np.int64)
    for k, part in parts.mapInArrow(add, "at long, part binary").collect():
        out[k : k + SLICE] = np.frombuffer(part, np.int64)
    return out
