"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.runtime import configure_workers

Columns = Mapping[str, Any]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to an iterator over the non-empty Arrow batches of each partition.

    `func` may yield any number of output batches, each a mapping of column names to values.
    """
    configure_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch, producing one output batch per input batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def batch_column(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str, *cols: Column
) -> Column:
    """Apply `func` to `cols` as an Arrow UDF. All other columns stay in the JVM."""
    configure_workers(spark)
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*cols)


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data`, split at the given element offsets."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, arrow_buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets running from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of `mask` in each segment."""
    starts = offsets[:-1]
    is_non_empty = np.diff(offsets) > 0
    counts = np.zeros(len(starts), np.int64)
    counts[is_non_empty] = np.add.reduceat(mask, starts[is_non_empty], dtype=np.int32)
    return counts
