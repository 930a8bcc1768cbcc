"""Micro-batch execution and idempotent state updates shared by all streaming jobs.

Each job stores its checkpoint and tables in one output directory and keeps no state on the
executors. A micro-batch writes the table version matching its batch ID and reads only earlier
versions, so a retry gives the same result regardless of which writes succeeded before the failure.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.sources import filesystem
from gleanery.sources.keyed_table import JsonLog, KeyedTable
from gleanery.sources.scratch import scratch_scope, store

DEFAULT_INTERVAL = "10 seconds"


@dataclass(frozen=True)
class StreamJob:
    """Base class for streaming jobs.

    A job's ``start`` method starts or resumes it. Its tables can be read at any time.

    Attributes:
        output_path: the directory for the job's tables and checkpoint.
        interval: the trigger interval. If None, the job processes all available data and then
            stops.
    """

    spark: SparkSession
    output_path: str
    interval: str | None = DEFAULT_INTERVAL

    def _table(
        self,
        name: str,
        key_schema: str,
        *value_schema: str,
        bucket: Callable[[Column], Column] | None = None,
    ) -> KeyedTable:
        keys = [field.split()[0] for field in key_schema.split(",")]
        path = filesystem.join(self.output_path, name)
        return KeyedTable(
            self.spark, path, ", ".join([key_schema, *value_schema]), keys, bucket
        )

    def _log(self, name: str, schema: str) -> JsonLog:
        return JsonLog(self.spark, filesystem.join(self.output_path, name), schema)

    def _screen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the valid rows of a micro-batch. Overrides must record any rows they reject."""
        return rows

    def _run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> StreamingQuery:
        """Prepare and materialize each micro-batch, then call ``process_batch(rows, batch_id)``."""

        def run_micro_batch(rows: DataFrame, batch_id: int) -> None:
            # Materializing the rows reads the source exactly once and moves them to the caller's
            # session, where adaptive query execution is not disabled.
            with scratch_scope(self.spark):
                process_batch(
                    store(prepare(self._screen(rows, batch_id)), self.spark), batch_id
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation", filesystem.join(self.output_path, "checkpoint")
            )
            .trigger(**trigger)
            .foreachBatch(run_micro_batch)
            .start()
        )


def count_copies(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``.

    Partial aggregation collapses heavily duplicated rows before the shuffle.
    """
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def flag_new_keys(
    seen_table: KeyedTable, incoming: DataFrame, batch_id: int
) -> DataFrame:
    """Add an ``is_new`` flag for keys missing from ``seen_table``, and upsert those keys into it.

    Args:
        incoming: a materialized DataFrame with one row per key.
    """
    keys = list(seen_table.keys)
    existing = seen_table.read(before=batch_id, among=incoming.select(*keys))
    flagged = incoming.join(existing.withColumn("is_new", F.lit(False)), keys, "left")
    flagged = (store(flagged) if batch_id else flagged).fillna(True, "is_new")
    seen_table.upsert(flagged.where("is_new").select(*keys), batch_id)
    return flagged


def conditional_upsert(
    table: KeyedTable,
    incoming: DataFrame,
    condition: Callable[[Column, Column], Column],
    batch_id: int,
) -> DataFrame:
    """Insert rows with new keys and update existing rows where ``condition`` is true.

    Args:
        incoming: a materialized DataFrame with one row per key.
        condition: a predicate on the incoming row and the existing row, both passed as structs.

    Returns:
        The upserted rows with ``change`` 1, and the rows they replace with ``change`` -1.
    """
    keys = list(table.keys)
    values = F.struct(*[name for name in incoming.columns if name not in keys])
    existing = table.read(before=batch_id, among=incoming.select(*keys))
    joined = incoming.select(*keys, values.alias("new")).join(
        existing.select(*keys, values.alias("old")), keys, "left"
    )
    upserts = store(
        joined.where(F.isnull("old") | condition(F.col("new"), F.col("old")))
    )
    table.upsert(upserts.select(*keys, "new.*"), batch_id)
    retractions = upserts.where("old IS NOT NULL").selectExpr(
        *keys, "old.*", "-1 AS change"
    )
    return upserts.selectExpr(*keys, "new.*", "1 AS change").unionByName(retractions)


def add_to_totals(table: KeyedTable, deltas: DataFrame, batch_id: int) -> DataFrame:
    """Add deltas to a table of running totals and return the totals of the affected keys.

    ``deltas`` may contain multiple rows per key.
    """
    keys = list(table.keys)
    sum_exprs = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
    totals = store(deltas.groupBy(*keys).agg(*sum_exprs))
    if batch_id:
        existing = table.read(before=batch_id, among=totals.select(*keys))
        totals = store(existing.unionByName(totals).groupBy(*keys).agg(*sum_exprs))
    table.upsert(totals, batch_id)
    return totals
