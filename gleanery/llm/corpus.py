"""Corpus filtering and deduplication by id, and column expressions shared across operators."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.balance import lookup_join, count_rows_by_key
from gleanery.sources.scratch import store, materialize_with_metrics

_log = logging.getLogger(__name__)


def sanitize_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def utf8_bytes(column: Column | str) -> Column:
    """Cast a string column to binary, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def cast_id_to_long(name: str = "doc_id") -> Column:
    """Cast an id column of any integer type to ``bigint``."""
    return F.col(name).cast("bigint").alias(name)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays. Null elements never match."""
    matches = F.zip_with(left, right, lambda a, b: F.coalesce(a == b, F.lit(False)))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _join_by_id(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    # Wrap the caller's columns in a struct to avoid name collisions in the join.
    wrapped = df.select(key, F.struct("*").alias("row"))
    return lookup_join(wrapped, ids.select(key), key, how).select("row.*")


def filter_by_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep rows whose id is in ``ids``. Texts are not shuffled if ``ids`` can be broadcast."""
    return _join_by_id(df, store(ids.select(key)), key, "left_semi")


def exclude_by_ids(df: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows whose id is in ``ids``; see ``filter_by_ids``."""
    return _join_by_id(df, store(ids.select(key)), key, "left_anti")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return exactly one row per id.

    For duplicate ids, the row whose ``order_by`` value sorts last is kept. Rows with a null id
    cannot be referenced and are dropped. Both counts are logged in a warning. If all ids are
    already unique and non-null, the check reads only the id column.
    """
    is_null_id = F.isnull(key)
    invalid_ids, metrics = materialize_with_metrics(
        count_rows_by_key(df, key).where(is_null_id | (F.col("row_count") > 1)),
        unnamed=F.sum(F.when(is_null_id, F.col("row_count"))),
        repeated=F.count(key),
    )
    if not metrics["unnamed"] and not metrics["repeated"]:
        return df
    _log.warning(
        "left out %d rows without %s, and kept one row each for %d repeated ids",
        metrics["unnamed"] or 0,
        key,
        metrics["repeated"],
    )
    rows_with_id = df.where(~is_null_id)
    row_struct = F.struct("*")
    last_row = F.max_by(
        "row", F.struct(F.col("row")[order_by], F.to_json("row"))
    ).alias("row")
    duplicates = _join_by_id(rows_with_id, invalid_ids, key, "left_semi").select(
        key, row_struct.alias("row")
    )
    deduplicated = store(duplicates.groupBy(key).agg(last_row)).select("row.*")
    return _join_by_id(rows_with_id, invalid_ids, key, "left_anti").union(deduplicated)
