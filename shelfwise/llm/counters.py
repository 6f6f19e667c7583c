"""Arrays of a fixed size that tasks fill on their own and Spark adds up.

Each task sends its array in chunks, and the chunks are added in two steps, so
neither a task nor the driver ever holds more than a few of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 16
SCHEMA = "part long, chunk int, data binary"


def chunks(array: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's array as rows of SCHEMA."""
    part = TaskContext.get().partitionId()
    for i in range(0, len(array), CHUNK):
        if array[i : i + CHUNK].any():
            data = zlib.compress(array[i : i + CHUNK].tobytes(), 1)
            yield pa.RecordBatch.from_pydict({"part": [part], "chunk": pa.array([i // CHUNK], pa.int32()), "data": pa.array([data], pa.binary())})


def total(parts: DataFrame, size: int, kind: type, into: type) -> np.ndarray:
    """Sum of all tasks' arrays of ``size`` values of type ``kind``, as type ``into``."""

    def add(source: type):
        def added(key: tuple, rows: pa.Table) -> pa.Table:
            result = None
            for data in rows["data"]:
                values = np.frombuffer(zlib.decompress(data.as_py()), source).astype(into)
                result = values if result is None else result + values
            packed = pa.array([zlib.compress(result.tobytes(), 1)], pa.binary())
            return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "chunk": pa.array([key[1].as_py()], pa.int32()), "data": packed})

        return added

    tasks = parts.agg(F.approx_count_distinct("part")).first()[0]
    width = max(1, int(tasks**0.5))
    some = parts.select(F.pmod("part", F.lit(width)).alias("part"), "chunk", "data").groupBy("part", "chunk").applyInArrow(add(kind), SCHEMA)
    every = some.select(F.lit(0).cast("long").alias("part"), "chunk", "data").groupBy("part", "chunk").applyInArrow(add(into), SCHEMA)
    result = np.zeros(size, into)
    for row in every.toLocalIterator():
        values = np.frombuffer(zlib.decompress(bytes(row["data"])), into)
        result[row["chunk"] * CHUNK : row["chunk"] * CHUNK + len(values)] = values
    return result
