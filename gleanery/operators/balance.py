"""Partition sizing and skew handling: size-checked broadcasts and salted joins for hot keys."""

import logging
import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.sources.scratch import store

# Maximum on-disk size of a materialized table to broadcast.
BROADCAST_BYTES = 16 << 20
# A key with more rows than this is hot, and is split into salt buckets of this size.
HOT_KEY_ROWS = 250_000
# Maximum number of keys treated as hot. Any other key holds under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Target rows per aggregation task, with no cap on the number of tasks.
TASK_ROWS = 2_000_000
# Approximate ratio of memory used by exploded rows to the same rows packed in arrays.
PACKING = 8
# Files in this size range can be expensive to process, yet have too few splits to use every core.
SPREAD_FROM_BYTES = 256 << 10
SPREAD_TO_BYTES = 256 << 20
SPREAD_TASK_BYTES = 32 << 10

_log = logging.getLogger(__name__)


def get_table_size_bytes(table: DataFrame) -> int:
    """Return the total size of a table's source files, ignoring filters and projections."""
    scans = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size()))


def _is_broadcast_enabled(spark: SparkSession) -> bool:
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def fits_broadcast(table: DataFrame, shrunk_by: int = 1) -> bool:
    """Return whether broadcasts are enabled and a materialized table is small enough for one."""
    max_bytes = BROADCAST_BYTES * shrunk_by
    return (
        _is_broadcast_enabled(table.sparkSession)
        and get_table_size_bytes(table) <= max_bytes
    )


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Prepare a DataFrame for use as the lookup table in ``lookup_join``.

    The input must be no larger than its sources, as with a filter or an aggregation. It is
    materialized to measure its size, unless the sources are already small enough to broadcast or
    broadcasts are disabled.
    """
    needs_size_check = _is_broadcast_enabled(rows.sparkSession) and not fits_broadcast(
        rows
    )
    return store(rows) if needs_size_check else rows


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small scan across cores before expensive per-row work; skip large scans."""
    size_bytes = get_table_size_bytes(rows)
    if not SPREAD_FROM_BYTES <= size_bytes <= SPREAD_TO_BYTES:
        return rows
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // SPREAD_TASK_BYTES,
    )
    return (
        rows
        if len(rows.inputFiles()) >= num_partitions
        else rows.repartition(num_partitions)
    )


def get_full_parallelism(rows: DataFrame) -> int:
    """Return a partition count for small, compute-heavy data that must not be coalesced."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_partition_count(rows: DataFrame, expanded_row_count: float) -> int:
    """Return a partition count that uses every core, with at most about ``TASK_ROWS`` per task."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(expanded_row_count / TASK_ROWS))


def repartition_for_expansion(rows: DataFrame, expanded_row_count: float) -> DataFrame:
    """Repartition a compact table whose few splits would each pack too many rows into arrays."""
    num_partitions = estimate_partition_count(rows, expanded_row_count / PACKING)
    return (
        rows.repartition(num_partitions)
        if num_partitions > estimate_partition_count(rows, 0)
        else rows
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def count_rows_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the ``row_count`` for each key."""
    return rows.groupBy(*keys).agg(F.count("*").alias("row_count"))


def compute_key_loads(rows: DataFrame, at_most: int, *keys: str) -> DataFrame:
    """Count rows per key for ``lookup_join``. Return no rows if ``at_most`` rules out a hot key."""
    return count_rows_by_key(rows if at_most > HOT_KEY_ROWS else rows.limit(0), *keys)


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _find_hot_keys(loads: DataFrame) -> DataFrame:
    """Return the top ``MAX_HOT_KEYS`` keys whose ``row_count`` exceeds ``HOT_KEY_ROWS``."""
    hot_keys = loads.where(F.col("row_count") > HOT_KEY_ROWS)
    return hot_keys.orderBy(F.desc("row_count")).limit(MAX_HOT_KEYS)


def get_hot_key_salt_counts(loads: DataFrame, key: str) -> dict:
    """Map each hot value of ``key`` to its number of salt buckets."""
    hot_key_rows = _find_hot_keys(loads).select(key, "row_count").collect()
    return {
        value: math.ceil(row_count / HOT_KEY_ROWS) for value, row_count in hot_key_rows
    }


def lookup_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
    fact_rows: float = 0,
) -> DataFrame:
    """Join a potentially skewed fact table to a materialized lookup table.

    Broadcast the lookup table if possible, and fall back to ``salted_join`` otherwise.

    Args:
        lookup_table: must be selected from files, or from the result of ``store`` or
            ``prepare_lookup_table``, so that its size is known.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        loads: the approximate ``row_count`` per join key in ``facts``, if already available.
            Providing it saves a scan of the fact table.
        fact_rows: the approximate row count of ``facts``, if known. A shuffle join then uses more
            partitions than the session default if tasks would otherwise exceed ``TASK_ROWS``.
    """
    if fits_broadcast(lookup_table):
        return facts.join(F.broadcast(lookup_table), _normalize_join_keys(on), how)
    return salted_join(facts, lookup_table, on, how, loads, fact_rows)


def _shuffle_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    join_keys: list[str],
    how: str,
    fact_rows: float,
) -> DataFrame:
    if fact_rows and (
        num_partitions := estimate_partition_count(facts, fact_rows)
    ) > get_full_parallelism(facts):
        facts = facts.repartition(num_partitions, *join_keys)
        lookup_table = lookup_table.repartition(num_partitions, *join_keys)
    return facts.join(lookup_table, join_keys, how)


def salted_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
    fact_rows: float = 0,
) -> DataFrame:
    """Like ``lookup_join``, but shuffle both sides, for a lookup table that grows with the facts.

    Fact rows for each hot key are salted across several tasks, and the matching lookup rows are
    replicated for every salt value.
    """
    join_keys = _normalize_join_keys(on)
    loads = count_rows_by_key(facts, *join_keys) if loads is None else loads
    hot_salt_count = F.ceil(F.col("row_count") / HOT_KEY_ROWS).alias("_shares")
    hot_keys = _find_hot_keys(loads).select(*join_keys, hot_salt_count)
    hot_key_rows = hot_keys.collect()
    _log.info(
        "shuffling a lookup by %s, with %d hot keys",
        ", ".join(join_keys),
        len(hot_key_rows),
    )
    if not hot_key_rows:
        return _shuffle_join(facts, lookup_table, join_keys, how, fact_rows)
    hot_keys = facts.sparkSession.createDataFrame(
        hot_key_rows, hot_keys.schema
    ).coalesce(1)

    # Salt by source partition ID. Unlike a row hash, it can separate exact duplicates, and unlike
    # a random number, it is deterministic across task retries. Rows with a null join key never
    # match, so they can go to any partition.
    partition_id = F.spark_partition_id()
    salt_count = F.coalesce("_shares", F.lit(1))
    has_null_key = reduce(or_, [F.isnull(key) for key in join_keys])
    salt = F.when(has_null_key, partition_id).otherwise(partition_id % salt_count)
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    salted = facts.join(F.broadcast(hot_keys), join_keys, "left").withColumn(
        "_salt", salt
    )
    replicated = lookup_table.join(F.broadcast(hot_keys), join_keys, "left").withColumn(
        "_salt", all_salts
    )
    salted = salted.drop("_shares")
    replicated = replicated.drop("_shares")
    return _shuffle_join(
        salted, replicated, [*join_keys, "_salt"], how, fact_rows
    ).drop("_salt")


def expand_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    transform: Callable[[DataFrame], DataFrame],
    expanded_row_count: float | None = None,
) -> DataFrame:
    """Apply ``transform``, which expands rows and then aggregates them within ``keys``.

    Non-hot keys are repartitioned before expansion, so ``transform`` needs no further shuffle.
    Hot keys keep their existing partitioning, and only their partial aggregates are shuffled.

    Args:
        expanded_row_count: the approximate number of rows that ``transform`` aggregates, used to
            set the partition count. If omitted, Spark sizes partitions by shuffle bytes, which
            are a poor estimate of task memory.
    """
    partition_args = (
        []
        if expanded_row_count is None
        else [estimate_partition_count(rows, expanded_row_count)]
    )
    if is_hot is None:
        return transform(rows.repartition(*partition_args, *keys))
    non_hot_rows = rows.where(~is_hot).repartition(*partition_args, *keys)
    return transform(non_hot_rows).unionByName(transform(rows.where(is_hot)))
