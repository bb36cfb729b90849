"""Moving between Arrow batches and Python rows inside a task, with a bounded amount in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 256
_BATCH_BYTES = 4 << 20
_BYTES_PER_VALUE = 64


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Pass the rows of each partition through `function` as a stream of dicts. Keys outside `schema` are ignored."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in function(_iter_rows(batches)):
            held.append(row)
            size += _approximate_bytes(row)
            if size >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, arrow_schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, arrow_schema)

    return rows.mapInArrow(run, struct)


def split_batches(
    batches: Iterable[pa.RecordBatch], text: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column `text` holds about `size` bytes, or one longer text."""
    for batch in batches:
        lengths = pc.binary_length(batch[text]).fill_null(0).to_numpy()
        _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
        _release_memory()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    _release_memory()


def _release_memory() -> None:
    """Workers outlive their tasks, and Arrow would keep what each step has freed."""
    pa.default_memory_pool().release_unused()


def _approximate_bytes(row: dict) -> int:
    return sum(
        _BYTES_PER_VALUE + (len(value) if hasattr(value, "__len__") else 0)
        for value in row.values()
    )
