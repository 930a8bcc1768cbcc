"""Upserts and appends on plain folders, for deployments without a table format that has MERGE."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.numbers import HOUR_SECONDS
from gleanery.operators.balance import lookup_join
from gleanery.operators.ordering import top_n_per_group
from gleanery.operators.sieve import apply_bloom_filter
from gleanery.sources import filesystem
from gleanery.sources.scratch import store
from gleanery.sources.sinks import publishing
from gleanery.sources.tables import read_folders

# Number of folders merged into one at each compaction tier. With tiered compaction, both the
# folders opened per read and the number of times a row is rewritten grow logarithmically.
FOLDERS_PER_MERGE = 8
# Number of buckets in a bucketed table. Each bucket is contained in a single file.
BUCKETS = 8_192


def by_hash(key: Column) -> Column:
    """Bucket by hash, for keys with no natural locality."""
    return F.xxhash64(key)


def by_hour(key: Column) -> Column:
    """Bucket by hour, for timestamp keys that are mostly recent."""
    return F.floor(F.unix_seconds(key) / HOUR_SECONDS)


@dataclass(frozen=True)
class _Versions:
    """Base class for a versioned dataset with a single writer.

    A folder named ``<last>-<first>`` holds the rows of that version range. It is committed by a
    rename, so readers never see partial writes. Writing an existing version is a no-op.
    """

    spark: SparkSession
    path: str
    schema: str

    def next_version(self) -> int:
        """Return the latest version number plus one, or 0 if there are no versions."""
        return (
            max((last_version for last_version, _, _ in self._folders()), default=-1)
            + 1
        )

    def superseded(self) -> list[str]:
        """Return the folders no longer needed by readers or write retries, for a retention job."""
        retained_folders = {*self._live(), *self._live(before=self.next_version() - 1)}
        return [
            folder for _, _, folder in self._folders() if folder not in retained_folders
        ]

    def _begin(self, version: int) -> tuple[list[str], AbstractContextManager[str]]:
        """Return the folders to compact into a new version and the context that commits it."""
        num_versions = 1
        while (version + 1) % (num_versions * FOLDERS_PER_MERGE) == 0:
            num_versions *= FOLDERS_PER_MERGE
        first_version = version + 1 - num_versions
        folder = filesystem.join(self.path, f"{version:010d}-{first_version:010d}")
        return self._live(before=version, since=first_version), publishing(
            self.spark, folder
        )

    def _folders(self) -> list[tuple[int, int, str]]:
        """Return the last version, first version and path of each folder, oldest first."""
        names = filesystem.list_names(self.spark, self.path)
        return [
            (*map(int, name.split("-")), filesystem.join(self.path, name))
            for name in names
        ]

    def _live(self, before: int | None = None, since: int = 0) -> list[str]:
        """Return the fewest folders covering the versions in ``[since, before)``, oldest first."""
        live_folders = []
        for last_version, first_version, folder in reversed(self._folders()):
            if since <= last_version and (before is None or last_version < before):
                live_folders.insert(0, folder)
                before = first_version
        return live_folders


class JsonLog(_Versions):
    """An append-only log in JSON Lines format."""

    def append(self, rows: DataFrame, line: Column, version: int) -> None:
        """Append one line per row as the given version."""
        if version < self.next_version():
            return
        folders_to_compact, commit_context = self._begin(version)
        existing_lines = read_folders(
            self.spark, folders_to_compact, "value string", "text"
        )
        with commit_context as staging_path:
            existing_lines.union(rows.select(line)).write.text(staging_path)

    def read(self) -> DataFrame:
        """Read all committed lines, parsed with the log's schema."""
        return read_folders(self.spark, self._live(), self.schema, "json")


@dataclass(frozen=True)
class KeyedTable(_Versions):
    """A Parquet table with one row per non-null key.

    Attributes:
        bucket: ``by_hash`` or ``by_hour``, applied to the first key column. Each version is then
            written as files of whole buckets, sorted by key. Monotonically increasing keys do not
            need bucketing.
    """

    keys: Sequence[str]
    bucket: Callable[[Column], Column] | None = None

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        Args:
            before: exclude this version and later ones, as required when retrying that version.
            among: a materialized table of distinct values of the leading key columns. Only
                matching rows are returned, and row groups outside their range or buckets are
                skipped.
        """
        return self._merged(self._live(before), among)

    def upsert(
        self, rows: DataFrame, version: int, leading: Column | None = None
    ) -> None:
        """Insert or replace rows as the given version. Input keys must be unique.

        Rows that already have ``_bucket`` from ``with_bucket`` are written without repartitioning.

        Args:
            leading: predicate for the rows to sort first in each file of a bucketed table. A scan
                that filters on the same predicate can then skip the other rows' Parquet pages.
        """
        if version < self.next_version():
            return
        folders_to_compact, commit_context = self._begin(version)
        if folders_to_compact:
            rows = self._overlay(
                self._merged(folders_to_compact), store(rows.drop("_bucket"))
            )
        if self.bucket:
            if "_bucket" not in rows.columns:
                rows = self.with_bucket(rows).hint("rebalance", "_bucket")
            sort_key = F.col("_bucket")
            if leading is not None:
                # Spark sorts fastest on the first sort column, so encode the flag in that column.
                sort_key = F.when(leading, sort_key).otherwise(sort_key + BUCKETS)
            rows = rows.sortWithinPartitions(sort_key, *self.keys)
        elif folders_to_compact:
            rows = store(rows).orderBy(*self.keys)
        with commit_context as staging_path:
            rows.withColumn("_version", F.lit(version).cast("bigint")).write.parquet(
                staging_path
            )

    def with_bucket(self, rows: DataFrame) -> DataFrame:
        """Add the ``_bucket`` column. Pre-partitioning by it avoids a shuffle in ``upsert``."""
        return rows.withColumn("_bucket", self._bucket())

    def _bucket(self) -> Column:
        return F.pmod(self.bucket(F.col(self.keys[0])), F.lit(BUCKETS)).cast("int")

    def _near(self, key_values: DataFrame) -> Column:
        """Build a pushdown predicate that matches a superset of the rows with these key values."""
        agg_exprs = [
            F.array(F.min(name), F.max(name)).alias(name) for name in key_values.columns
        ]
        if self.bucket:
            agg_exprs.append(F.collect_set(self._bucket()).alias("_bucket"))
        (key_stats,) = key_values.agg(*agg_exprs).toArrow().to_pylist()
        buckets = key_stats.pop("_bucket", [])
        predicates = [
            F.col(name).between(*bounds) for name, bounds in key_stats.items()
        ]
        if 0 < len(buckets) < BUCKETS / 2:
            predicates.append(F.expr(f"_bucket IN ({', '.join(map(str, buckets))})"))
        return reduce(and_, predicates)

    def _merged(self, folders: list[str], among: DataFrame | None = None) -> DataFrame:
        schema = f"{self.schema}, _bucket int, _version bigint"
        pushdown_filter = self._near(among) if folders and among is not None else None

        def scan_folders(paths: list[str]) -> DataFrame:
            rows = read_folders(self.spark, paths, schema)
            if pushdown_filter is None:
                return rows
            if len(among.columns) < len(self.keys):
                candidates = apply_bloom_filter(
                    rows.where(pushdown_filter), among, among.columns
                )
                return lookup_join(candidates, among, among.columns, "left_semi")
            return rows.where(pushdown_filter).join(among, among.columns, "left_semi")

        # The oldest folder holds most of the rows, so keep it out of the deduplication sort.
        rows = scan_folders(folders[:1])
        if len(folders) > 1:
            updates = scan_folders(folders[1:])
            if len(folders) > 2:
                updates = top_n_per_group(
                    updates, self.keys, [F.desc("_version")], 1
                ).drop("rank")
            rows = self._overlay(rows, updates)
        return rows.drop("_bucket", "_version")

    def _overlay(self, base_rows: DataFrame, updates: DataFrame) -> DataFrame:
        return base_rows.join(updates, list(self.keys), "left_anti").unionByName(
            updates
        )
