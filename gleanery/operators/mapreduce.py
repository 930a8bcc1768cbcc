"""Run user-defined Python map and reduce functions on Spark.

A record is a row whose first column is its key. The remaining columns form its value: a scalar for
one column, or a tuple for several. Mappers and reducers return whole rows as flat tuples.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain, repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.operators.balance import repartition_small_scan
from gleanery.session import register_pickle_by_value

ROWS_PER_BATCH = 20_000
# Maximum number of keys a task buffers for a combiner before flushing.
COMBINER_KEYS = 500_000


class GroupedValues:
    """The values of one key in ascending order. They are streamed and can only be read once.

    ``len(values)`` is known up front, iterating yields each value, and ``runs()`` yields
    each distinct value with its count.
    """

    def __init__(self, count: int, records: Iterator[tuple]):
        self._count = count
        self._runs = self._read(records)

    def __len__(self) -> int:
        return self._count

    def __iter__(self) -> Iterator:
        return chain.from_iterable(repeat(value, count) for value, count in self._runs)

    def runs(self) -> Iterator[tuple[Any, int]]:
        """Return an iterator over the unconsumed ``(value, count)`` pairs."""
        return self._runs

    def _read(self, records: Iterator[tuple]) -> Iterator[tuple[Any, int]]:
        remaining = self._count
        while remaining:
            _, value, count = next(records)
            remaining -= count
            yield value, count


Mapper = Callable[[Any, Any], Iterable[tuple]]
Reducer = Callable[[Any, GroupedValues], tuple]
Combiner = Callable[[Any, Any], Any]


def _to_list(column: pa.Array) -> list:
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    if pa.types.is_string(column.type) or (is_numeric and not column.null_count):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _map_records(
    rows: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    trailing: int = 0,
) -> DataFrame:
    """Stream each partition through ``func`` as ``(key, value, *trailing columns)``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    value_end = len(rows.columns) - trailing
    if value_end < 2:
        raise ValueError("records need a key column and at least one value column")

    def to_records(batch: pa.RecordBatch) -> Iterator[tuple]:
        columns = [_to_list(column) for column in batch.columns]
        values = columns[1] if value_end == 2 else zip(*columns[1:value_end])
        return zip(columns[0], values, *columns[value_end:])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(
            func(chain.from_iterable(map(to_records, batches))), ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(arrow_schema))
            )

    register_pickle_by_value()
    return rows.mapInArrow(map_batches, schema)


def _apply_combiner(
    records: Iterable[tuple], combiner: Combiner, multi_column: bool
) -> Iterator[tuple]:
    buffer = {}

    def flush() -> Iterator[tuple]:
        for key, value in buffer.items():
            yield (key, *value) if multi_column else (key, value)
        buffer.clear()

    for key, value in records:
        buffer[key] = combiner(buffer[key], value) if key in buffer else value
        if len(buffer) >= COMBINER_KEYS:
            yield from flush()
    yield from flush()


def flat_map(
    records: DataFrame,
    mapper: Mapper,
    schema: StructType | str,
    combiner: Combiner | None = None,
) -> DataFrame:
    """Call ``mapper(key, value)`` on each record to produce zero or more rows of ``schema``.

    Args:
        combiner: merges two values with the same output key, for map-side aggregation.
            It must be associative and commutative.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    multi_column = len(schema) > 2

    def map_partition(inputs: Iterator[tuple]) -> Iterable[tuple]:
        rows = chain.from_iterable(mapper(key, value) for key, value in inputs)
        if combiner is None:
            return rows
        keyed = ((row[0], row[1:]) for row in rows) if multi_column else rows
        return _apply_combiner(keyed, combiner, multi_column)

    return _map_records(repartition_small_scan(records), map_partition, schema)


def reduce_groups(
    records: DataFrame,
    reducer: Reducer,
    schema: StructType | str,
    combiner: Combiner | None = None,
) -> DataFrame:
    """Call ``reducer(key, values)`` once per key to produce one row of ``schema``.

    Groups are streamed rather than held in memory, and duplicate values are counted before the
    shuffle, so a hot key's reducer only receives its distinct values. If those have high
    cardinality, pass a ``combiner``, as in ``flat_map``, to pre-aggregate within each task.
    """
    if combiner is not None:
        multi_column = len(records.columns) > 2
        records = _map_records(
            records,
            lambda inputs: _apply_combiner(inputs, combiner, multi_column),
            records.schema,
        )
    key_col, *value_cols = [f"`{name}`" for name in records.columns]
    # Grouping sets add a total-count row for each key, which is sorted before the key's values.
    runs = (
        records.groupingSets([[key_col, *value_cols], [key_col]], key_col, *value_cols)
        .agg(F.count("*").alias("_copies"), F.grouping_id().alias("_is_total"))
        .repartition(key_col)
        .sortWithinPartitions(key_col, F.desc("_is_total"), *value_cols)
        .drop("_is_total")
    )

    def reduce_partition(inputs: Iterator[tuple]) -> Iterator[tuple]:
        for key, _, count in inputs:
            values = GroupedValues(count, inputs)
            yield reducer(key, values)
            deque(values.runs(), maxlen=0)

    return _map_records(runs, reduce_partition, schema, trailing=1)


def map_reduce(
    records: DataFrame,
    mapper: Mapper,
    mapped_schema: StructType | str,
    reducer: Reducer,
    schema: StructType | str,
    combiner: Combiner | None = None,
) -> DataFrame:
    """Run ``flat_map`` followed by ``reduce_groups``."""
    return reduce_groups(
        flat_map(records, mapper, mapped_schema, combiner), reducer, schema
    )
