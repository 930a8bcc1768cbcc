"""Jobs for ingesting new rating files, upserting ratings and refreshing derived tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.balance import repartition_small_scan
from gleanery.operators.deliveries import (
    RATING_KEY,
    VERSION_SCHEMA,
    get_accepted_lines,
    incoming_to_versions,
    classify_merge_outcomes,
    get_latest_versions,
    parse_rating_lines,
    stored_to_versions,
)
from gleanery.sources import filesystem
from gleanery.sources.keyed_table import KeyedTable, by_hash
from gleanery.sources.lines import read_numbered_lines
from gleanery.sources.ratings import DeliveryFolder
from gleanery.sources.scratch import scratch_scope, store
from gleanery.sources.sinks import write_table


def load_rating_files(
    spark: SparkSession, input_path: str, output_path: str, **text_options: str
) -> DeliveryFolder:
    """Load new CSV files into a typed table and quarantine invalid lines."""
    deliveries = DeliveryFolder(spark, output_path)
    with scratch_scope(spark):
        deliveries.add(read_numbered_lines(spark, input_path, **text_options))
    return deliveries


class CurrentRatings:
    """A table of the latest rating per user and item.

    A merge writes only the incoming keys. Merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"user_id string, item_id string, {VERSION_SCHEMA}"
        self._table = KeyedTable(spark, path, schema, RATING_KEY, by_hash)

    def merge_ratings(self, ratings: DataFrame) -> None:
        """Upsert rows from an existing ratings table."""
        self._merge(stored_to_versions(repartition_small_scan(ratings)))

    def merge_delivery(self, lines: DataFrame) -> None:
        """Parse raw lines (``file_name``, ``line_no``, ``line``) and upsert the valid ratings."""
        self._merge(
            incoming_to_versions(
                get_accepted_lines(parse_rating_lines(repartition_small_scan(lines)))
            )
        )

    def table(self) -> DataFrame:
        """Return ``user_id``, ``item_id``, ``rating``, ``rated_at`` and net merge ``outcome``."""
        return classify_merge_outcomes(self._table.read())

    def _merge(self, rating_versions: DataFrame) -> None:
        table_version = self._table.next_version()
        with scratch_scope(self._table.spark):
            latest = get_latest_versions(rating_versions)
            if table_version:
                incoming = store(latest)
                existing = self._table.read(among=incoming.select(*RATING_KEY))
                latest = get_latest_versions(incoming.unionByName(existing))
            self._table.upsert(latest, table_version)


class RefreshedTable:
    """A table derived from a fixed set of base ratings plus all ingested rating files.

    New rows affect pruning and every item's mean, so they can change any part of a model. The
    table is therefore fully rebuilt as a new snapshot, which replaces the previous one only
    when it is complete.
    """

    def __init__(
        self, spark: SparkSession, path: str, build_fn: Callable[[DataFrame], DataFrame]
    ):
        self._spark = spark
        self._generations = filesystem.join(path, "generations")
        self._deliveries = DeliveryFolder(spark, filesystem.join(path, "deliveries"))
        self._build = build_fn

    def table(self, age: int = 0) -> DataFrame:
        """Read the snapshot ``age`` versions before the latest, or the oldest if out of range."""
        snapshots = filesystem.list_names(self._spark, self._generations)
        if not snapshots:
            raise FileNotFoundError(f"nothing has been built in {self._generations}")
        snapshot_dir = filesystem.join(self._generations, snapshots[-age - 1 :][0])
        return self._spark.read.parquet(filesystem.escape_glob(snapshot_dir))

    def refresh(
        self, ratings: DataFrame, lines: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Ingest lines from new files and return the previous and latest snapshots."""
        self._catch_up(ratings)
        with scratch_scope(self._spark):
            self._deliveries.add(lines)
        self._catch_up(ratings)
        return self.table(age=1), self.table()

    def _catch_up(self, ratings: DataFrame) -> None:
        snapshot_dir = filesystem.join(
            self._generations, f"{self._deliveries.load_count():06d}"
        )
        if not filesystem.exists(self._spark, snapshot_dir):
            ingested_ratings = self._deliveries.accepted().select(*ratings.columns)
            with scratch_scope(self._spark):
                write_table(
                    self._build(ratings.unionByName(ingested_ratings)), snapshot_dir
                )
