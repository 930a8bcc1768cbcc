"""Helpers for running vectorized code over a DataFrame in size-bounded Arrow blocks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.llm.ragged import lengths_to_offsets
from gleanery.session import register_pickle_by_value

# Intermediate arrays use tens of bytes per byte of text in a block.
BLOCK_BYTES = 512 << 10
BLOCK_ROWS = 10_000
# Each batch is copied off-heap several times when sent to Python. Spark's default is 64 MiB.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def blocks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches by string/binary size and row count. An oversized row gets its own block."""
    string_types = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())
    for batch in batches:
        row_bytes = np.zeros(len(batch), np.int64)
        for column in batch.columns:
            if column.type in string_types:
                row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
        offsets, start = lengths_to_offsets(row_bytes), 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def _iter_and_release_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Release unused Arrow memory after each batch so the worker doesn't retain it across tasks."""
    for batch in batches:
        yield batch
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with low memory usage, setting the session's batch size if it is unset."""
    register_pickle_by_value()
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(_iter_and_release_memory(batches))

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``func`` to each block.

    ``func`` must return equal-length columns matching ``schema``, with any number of rows.
    """
    output_schema = arrow_schema(schema)

    def process_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, max_bytes, max_rows):
            yield pa.record_batch(list(func(block)), schema=output_schema)

    return map_batches(df, process_blocks, schema)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return slices of a byte array as an Arrow binary array."""
    raw = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array([raw[start:end] for start, end in spans], pa.binary())


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return the list offsets into ``column.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())


def fields(column: pa.ListArray) -> list[np.ndarray]:
    """Flatten a list-of-structs column into one array per field."""
    return [
        field.to_numpy(zero_copy_only=False) for field in column.flatten().flatten()
    ]
