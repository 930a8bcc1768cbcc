"""Writers that publish output atomically.

Output is written to a hidden staging directory next to its destination and then renamed into place.
Existing output is never deleted: it is moved to ``.replaced/`` next to the destination, where
Spark's readers ignore it and where it can be restored or expired by a retention policy.
"""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from gleanery.functions import formats
from gleanery.operators.balance import union_all
from gleanery.operators.ordering import sort_by_key
from gleanery.sources import filesystem

REPLACED_FOLDER = ".replaced"
STAGING_PREFIX = ".staging-"

_log = logging.getLogger(__name__)


def _replace_output(spark: SparkSession, staged_path: str, path: str) -> None:
    if not filesystem.exists(spark, path):
        filesystem.rename(spark, staged_path, path)
        return
    parent, name = filesystem.split(spark, path)
    backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    backup_path = filesystem.join(parent, REPLACED_FOLDER, name, backup_id)
    filesystem.rename(spark, path, backup_path)
    try:
        filesystem.rename(spark, staged_path, path)
    except Exception:
        filesystem.rename(spark, backup_path, path)
        raise
    _log.info("the former %s is now %s", path, backup_path)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is renamed to ``path`` if the block succeeds."""
    parent, name = filesystem.split(spark, path)
    with filesystem.TemporaryFolder(spark, parent, STAGING_PREFIX) as staging_dir:
        staged_path = filesystem.join(staging_dir, name)
        yield staged_path
        _replace_output(spark, staged_path, path)
    _log.info("published %s", path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Publish a DataFrame as a Parquet table and return the published table."""
    spark = df.sparkSession
    with publishing(spark, path) as staged_path:
        df.write.parquet(staged_path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def _concat_partitions(df: DataFrame, parts_dir: str) -> DataFrame:
    """Write partitions to a new directory in parallel and read them in order as one partition."""
    spark = df.sparkSession
    df.write.parquet(parts_dir)
    names = filesystem.list_names(spark, parts_dir)
    files = (filesystem.escape_glob(filesystem.join(parts_dir, name)) for name in names)
    # Scanning the whole directory would order the files by size, not by name.
    return union_all(
        [spark.read.schema(df.schema).parquet(file) for file in files]
    ).coalesce(1)


def write_lines(
    df: DataFrame,
    line_expr: Column,
    path: str,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Publish one text line per row.

    With ``order_by``, lines are in ascending order when the files are read in name order. With
    ``single_file``, lines are still formatted and sorted in parallel; one task then streams them
    to the output file without buffering them in memory.
    """
    spark = df.sparkSession
    lines = (sort_by_key(df, *order_by) if order_by else df).select(
        line_expr.alias("line")
    )
    parent, _ = filesystem.split(spark, path)
    with filesystem.TemporaryFolder(spark, parent, STAGING_PREFIX) as parts_dir:
        if single_file:
            lines = (
                _concat_partitions(lines, parts_dir)
                if order_by
                else lines.repartition(1)
            )
        with publishing(spark, path) as staged_path:
            lines.write.text(staged_path)


def write_counts(
    counts: DataFrame,
    path: str,
    key: str = "term",
    ordered: bool = False,
    single_file: bool = False,
) -> None:
    """Publish ``(key,n)`` lines. If ordered, strings sort by code point and integers by value."""
    write_lines(
        counts,
        formats.format_pair(key, "n"),
        path,
        [key] if ordered else (),
        single_file,
    )


def write_partitions(
    df: DataFrame,
    path: str,
    column: str,
    file_format: str = "parquet",
    expected: Sequence[str] = (),
) -> None:
    """Overwrite the ``column=value`` partitions present in ``df`` and leave the others unchanged.

    If a value in ``expected`` has no rows, its partition is replaced by an empty directory.
    """
    spark = df.sparkSession
    with filesystem.TemporaryFolder(spark, path, STAGING_PREFIX) as staging_dir:
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        df.hint("rebalance", column).write.partitionBy(column).format(file_format).save(
            staging_dir
        )
        for value in expected:
            filesystem.make_folder(
                spark, filesystem.join(staging_dir, f"{column}={value}")
            )
        for name in filesystem.list_names(spark, staging_dir):
            _replace_output(
                spark, filesystem.join(staging_dir, name), filesystem.join(path, name)
            )
