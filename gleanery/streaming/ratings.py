"""Streaming jobs that update item totals and user recommendations as rating files arrive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.operators.balance import (
    get_hot_key_salt_counts,
    compute_key_loads,
    union_all,
)
from gleanery.operators.deliveries import (
    RATING_KEY,
    VERSION_SCHEMA,
    get_accepted_lines,
    incoming_to_versions,
    get_latest_versions,
    parse_rating_lines,
    get_rejected_lines,
    stored_to_versions,
)
from gleanery.operators.ordering import top_n_per_group
from gleanery.operators.recommend import rank_candidate_items, build_neighbor_lists
from gleanery.sources.keyed_table import KeyedTable, by_hash
from gleanery.sources.lines import number_lines
from gleanery.sources.scratch import store, materialize_with_count
from gleanery.streaming.increments import StreamJob, add_to_totals, conditional_upsert

_RATING_KEY_SCHEMA = "user_id string, item_id string"
# Ratings are summed separately by magnitude (powers of 1024), so that retracting an outlier cannot
# leave its floating-point error in the sum of the normal values.
_MAGNITUDE = "int(log2(greatest(abs(rating), 1)) / 10) AS magnitude"


def _is_later(line: Column, other: Column) -> Column:
    def get_sort_key(row: Column) -> Column:
        return F.struct(row["file_name"], row["line_no"])

    return get_sort_key(line) > get_sort_key(other)


class RatingLineJob(StreamJob):
    """Base class for jobs that parse rating lines and quarantine the invalid ones.

    The input must either come from ``read_line_stream`` or have a ``line_no`` column.
    """

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their ``status``."""
        return self._quarantine().read()

    def _quarantine(self) -> KeyedTable:
        key_schema = "file_name string, line_no bigint"
        return self._table("quarantine", key_schema, "line string, status string")

    def _screen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        lines = rows if "line_no" in rows.columns else number_lines(rows)
        parsed = store(parse_rating_lines(lines), self.spark)
        rejected = get_rejected_lines(parsed).select(
            "file_name", "line_no", "line", "status"
        )
        self._quarantine().upsert(rejected, batch_id)
        return get_accepted_lines(parsed)


class ItemRatingTotals(RatingLineJob):
    """Tracks ``raters`` and ``mean_rating`` per item, using each user's latest rating line."""

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start or resume the job."""
        value_schema = "file_name string, line_no bigint, rating double"
        ratings_table = self._table(
            "ratings", _RATING_KEY_SCHEMA, value_schema, bucket=by_hash
        )

        def get_latest_ratings(accepted: DataFrame) -> DataFrame:
            latest_first = [F.desc("file_name"), F.desc("line_no")]
            return top_n_per_group(accepted, RATING_KEY, latest_first, 1).drop(
                "rank", "ts"
            )

        def process_batch(incoming: DataFrame, batch_id: int) -> None:
            deltas = conditional_upsert(
                ratings_table, incoming, _is_later, batch_id
            ).selectExpr(
                "item_id", _MAGNITUDE, "change AS raters", "change * rating AS total"
            )
            add_to_totals(self._totals(), deltas, batch_id)

        return self._run(lines, process_batch, prepare=get_latest_ratings)

    def table(self) -> DataFrame:
        """Return the current rater count and mean rating for each item."""
        by_item = self._totals().read().where("raters > 0").groupBy("item_id")
        return by_item.agg(
            F.expr("sum(raters) AS raters"),
            F.expr("sum(total) / sum(raters) AS mean_rating"),
        )

    def _totals(self) -> KeyedTable:
        key_schema = "item_id string, magnitude int"
        return self._table(
            "totals", key_schema, "raters bigint, total double", bucket=by_hash
        )


@dataclass(frozen=True)
class StreamingRecommendations(RatingLineJob):
    """Refreshes recommendations for users with incoming ratings, using a fixed item-to-item model.

    A user's profile is their latest rating of each item, whether historical or streamed. No users
    are pruned, so new users get recommendations starting with their first rating.
    """

    limit: int = 10

    def start(
        self, lines: DataFrame, model: DataFrame, ratings: DataFrame
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            model: the table written by ``build_neighbors``.
            ratings: historical ratings used to seed the profiles. Read on the first start only.
        """
        neighbor_lists = build_neighbor_lists(model)
        profiles_table = self._table(
            "profiles", _RATING_KEY_SCHEMA, VERSION_SCHEMA, bucket=by_hash
        )
        profiles_table.upsert(
            get_latest_versions(stored_to_versions(ratings)), version=0
        )

        def process_batch(incoming: DataFrame, batch_id: int) -> None:
            version = batch_id + 1
            users, user_count = materialize_with_count(
                incoming.select("user_id").distinct()
            )
            existing = profiles_table.read(version, users)
            versions = union_all(
                [existing, incoming.withColumn("has_arrived", F.lit(True))]
            )
            latest, row_count = materialize_with_count(
                get_latest_versions(versions, "has_arrived")
            )
            profiles_table.upsert(
                latest.where("has_arrived").drop("has_arrived"), version
            )

            hot_keys = list(
                get_hot_key_salt_counts(
                    compute_key_loads(latest, row_count, "user_id"), "user_id"
                )
            )
            is_hot = F.col("user_id").isin(hot_keys) if hot_keys else None
            # An item has at most one row per user.
            item_loads = compute_key_loads(latest, user_count, "item_id")
            top_items = rank_candidate_items(
                latest, neighbor_lists, self.limit, is_hot, item_loads, row_count
            )
            entries = F.collect_list(F.struct("rank", "item_id", "rating", "weight"))
            by_user = top_items.groupBy("user_id").agg(entries.alias("entries"))
            self._lists().upsert(users.join(by_user, "user_id", "left"), batch_id)

        return self._run(
            lines,
            process_batch,
            lambda df: get_latest_versions(incoming_to_versions(df)),
        )

    def table(self) -> DataFrame:
        """Return ``user_id``, ``rank``, ``item_id``, predicted ``rating`` and its ``weight``."""
        return self._lists().read().select("user_id", F.inline("entries"))

    def _lists(self) -> KeyedTable:
        entry_type = (
            "struct<rank: int, item_id: string, rating: double, weight: double>"
        )
        return self._table(
            "lists", "user_id string", f"entries array<{entry_type}>", bucket=by_hash
        )
