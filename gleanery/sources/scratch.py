"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that is used twice, or that feeds a loop, is written there as Parquet. That cuts its
lineage, outlives any executor, and tells later joins its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gleanery.sources import filesystem

# Without dictionary encoding, Snappy compresses even identical rows by only about 20x. A table's
# on-disk size therefore bounds its in-memory size, which determines what can be broadcast.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which must be accessible to all executors.

    It may be unset only in local mode. Tables are then written to a dedicated subfolder of the
    system temp directory, and that subfolder is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_current_folder(spark: SparkSession) -> str:
    if scope_path := _scope_folder.get():
        return scope_path
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        folder = filesystem.TemporaryFolder(spark, shared_folder, "gleanery-")
        folder.remove_at_exit()
        _application_folders[cache_key] = folder.path
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path, valid until the enclosing scope (or, if none, the application) ends."""
    return filesystem.join(_get_current_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit.

    Long-running applications should wrap each unit of work in a scope. DataFrames created inside
    it must not be used afterwards.
    """
    with filesystem.TemporaryFolder(
        spark, _get_current_folder(spark), "scope-"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each table materialized in the block as soon as it is written.

    Spark otherwise keeps them until their plan is garbage-collected.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def store(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly materialize the rows in the shared folder and return the written table.

    The result is bound to ``spark`` if given, and otherwise to the input DataFrame's session.
    """
    spark = spark or rows.sparkSession
    return _write(rows, spark, scratch_path(spark))


def _write(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(filesystem.escape_glob(path))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and compute aggregate metrics over them in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return store(rows.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them in the same pass."""
    table, metrics = materialize_with_metrics(rows, row_count=F.count("*"))
    return table, metrics["row_count"]


class IterationCheckpointer:
    """Checkpoints the state of a loop, deleting each checkpoint once the next has been written."""

    def __init__(self):
        self._folder: filesystem.TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows. The result of the previous call must not be used afterwards."""
        spark = rows.sparkSession
        folder = filesystem.TemporaryFolder(spark, _get_current_folder(spark), "state-")
        table = _write(rows, spark, folder.path)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return table
