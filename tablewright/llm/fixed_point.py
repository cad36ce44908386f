"""Embedding vectors as exact integers, so that sums over them do not depend on how Spark splits the work.

Each component becomes the whole part (rounded down) of 256 times its value and
is kept as a 32-bit integer; a vector is one binary value. Components beyond
2**27 in either direction stop there, which keeps squared distances within 64
bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 256
MOST = 1 << 27


def pack(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Which vectors of a list column are usable, and those as integers.

    NULL vectors, empty ones and vectors with a NULL, NaN or infinite component
    are not.
    """
    column = column.cast(pa.list_(pa.float64()))
    offsets = column.offsets.to_numpy()
    values = column.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    number = pc.fill_null(values, float("nan")).to_numpy(zero_copy_only=False)
    broken = np.concatenate(([0], np.cumsum(~np.isfinite(number))))[offsets]
    usable = (np.diff(offsets) > 0) & (np.diff(broken) == 0) & column.is_valid().to_numpy(zero_copy_only=False)
    whole = np.clip(np.floor(SCALE * np.nan_to_num(number)), -MOST, MOST).astype(np.int32)
    rows = pa.Array.from_buffers(pa.binary(), len(column),
                                 [None, pa.py_buffer((4 * offsets).astype(np.int32)), pa.py_buffer(whole)])
    return pa.array(usable), rows.filter(pa.array(usable))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a 64-bit integer matrix."""
    if not len(column):
        return np.zeros((0, 0), np.int64)
    raw = b"".join(column.to_pylist())
    return np.frombuffer(raw, np.int32).reshape(len(column), -1).astype(np.int64)


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """``id_col``, ``others`` and x (the vector as integers) of every row with a usable vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, x = pack(batch.column(0))
            kept = batch.filter(usable)
            yield pa.RecordBatch.from_arrays([*kept.columns[1:], x], names=[*names, "x"])

    names = [id_col, *others]
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    return rows.select(vector_col, *names).mapInArrow(run, f"{kinds}, x binary")


def of_usual_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors of the most frequent length (the longest one of equals) and that length, 0 for an empty table."""
    size = F.octet_length("x").alias("size")
    first = vectors.groupBy(size).count().orderBy(F.desc("count"), F.desc("size")).first()
    bytes_each = first["size"] if first else 0
    return vectors.where(F.octet_length("x") == bytes_each), bytes_each // 4
