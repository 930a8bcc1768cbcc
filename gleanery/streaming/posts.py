"""Streaming jobs that maintain post metrics, a post archive and trending terms."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.numbers import HOUR_SECONDS, floor_time
from gleanery.functions.posts import TRACKED_PHRASES, matches_post_filter, place_label
from gleanery.operators.balance import count_rows_by_key
from gleanery.operators.ordering import top_n_per_group
from gleanery.operators.posts import get_earliest_deliveries, extract_valid_tokens
from gleanery.sources.keyed_table import JsonLog, KeyedTable, by_hour
from gleanery.sources.posts import UNREADABLE, split_invalid_records
from gleanery.sources.scratch import store
from gleanery.streaming.increments import (
    StreamJob,
    add_to_totals,
    count_copies,
    conditional_upsert,
    flag_new_keys,
)

BATCH_SECONDS = 10

_logger = logging.getLogger(__name__)


def batch_start() -> Column:
    """Return the start of the batch window in which a delivery was received."""
    return floor_time("received_at", BATCH_SECONDS).alias("batch_start")


def content_digest() -> Column:
    """Return a SHA-256 hash of a delivery's place and text, used for deduplication."""
    return F.unhex(F.sha2(F.concat(place_label(), F.lit("|"), "text"), 256))


def is_earlier(delivery: Column, other: Column) -> Column:
    """Return whether ``delivery`` was received before ``other``."""
    return delivery["received_at"] < other["received_at"]


class PostJob(StreamJob):
    """Base class for jobs on a stream of posts. Quarantines invalid records instead of failing."""

    needs_ids = True

    def quarantine(self) -> DataFrame:
        """Return ``received_at``, ``fault`` and ``record`` for all quarantined records."""
        return self._quarantine().read()

    def fault_counts(self) -> DataFrame:
        """Return the ``row_count`` of quarantined records per ``batch_start`` and ``fault``."""
        return count_rows_by_key(
            self.quarantine().select(batch_start(), "fault"), "batch_start", "fault"
        )

    def _quarantine(self) -> JsonLog:
        return self._log(
            "quarantine", "received_at timestamp, fault string, record string"
        )

    def _seen(self) -> KeyedTable:
        return self._table(
            "seen", "batch_start timestamp, digest binary", bucket=by_hour
        )

    def _run_narrowed(
        self,
        deliveries: DataFrame,
        project: Callable[[DataFrame], DataFrame],
        prepare: Callable[[DataFrame], DataFrame],
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Like ``_run``, but push ``project`` down to the scan unless validation needs full rows."""
        if UNREADABLE in deliveries.columns:
            return self._run(deliveries, process_batch, lambda df: prepare(project(df)))
        return self._run(project(deliveries), process_batch, prepare)

    def _screen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        if UNREADABLE not in rows.columns:
            return rows
        valid, invalid = split_invalid_records(store(rows, self.spark), self.needs_ids)
        if invalid_count := invalid.count():
            _logger.warning(
                "increment %d quarantines %d records", batch_id, invalid_count
            )
            self._quarantine().append(invalid, F.to_json(F.struct("*")), batch_id)
        return valid


class BatchMetrics(PostJob):
    """Counts ``received``, ``kept`` and ``kept_distinct`` deliveries per ten-second window."""

    needs_ids = False

    def start(
        self, deliveries: DataFrame, phrases: Sequence[str] = TRACKED_PHRASES
    ) -> StreamingQuery:
        """Start or resume the job. Duplicates are detected no matter how late they arrive."""
        digest = (
            F.when(matches_post_filter(phrases), content_digest())
            .otherwise(F.lit(b""))
            .alias("digest")
        )

        def select_dedup_key(df: DataFrame) -> DataFrame:
            return df.select(batch_start(), digest)

        def process_batch(digest_counts: DataFrame, batch_id: int) -> None:
            deltas = flag_new_keys(self._seen(), digest_counts, batch_id).selectExpr(
                "batch_start",
                "copies AS received",
                "IF(length(digest) > 0, copies, 0) AS kept",
                "int(length(digest) > 0 AND is_new) AS kept_distinct",
            )
            add_to_totals(self._metrics(), deltas, batch_id)

        return self._run_narrowed(
            deliveries, select_dedup_key, count_copies, process_batch
        )

    def table(self) -> DataFrame:
        """Return the current counts per batch window."""
        return self._metrics().read()

    def _metrics(self) -> KeyedTable:
        value_schema = "received bigint, kept bigint, kept_distinct bigint"
        return self._table("metrics", "batch_start timestamp", value_schema)


class PostArchive(PostJob):
    """Archives the earliest delivery of each post, no matter how late duplicates arrive."""

    def start(self, deliveries: DataFrame) -> StreamingQuery:
        """Start or resume the job."""

        def to_archive_schema(df: DataFrame) -> DataFrame:
            time_exprs = [
                "received_at AS first_received_at",
                "received_at AS last_received_at",
            ]
            return df.selectExpr(
                "post_id", "text", "lang", "created_at", *time_exprs, "1L deliveries"
            )

        def merge_by_post(entries: DataFrame) -> DataFrame:
            payload = F.struct("text", "lang", "created_at", "first_received_at")
            merged = entries.groupBy("post_id").agg(
                F.min_by(payload, "first_received_at").alias("first"),
                F.max("last_received_at").alias("last_received_at"),
                F.sum("deliveries").alias("deliveries"),
            )
            return merged.select("post_id", "first.*", "last_received_at", "deliveries")

        def process_batch(incoming: DataFrame, batch_id: int) -> None:
            existing = self._archive().read(
                before=batch_id, among=incoming.select("post_id")
            )
            self._archive().upsert(
                merge_by_post(existing.unionByName(incoming)) if batch_id else incoming,
                batch_id,
            )

        return self._run_narrowed(
            deliveries, to_archive_schema, merge_by_post, process_batch
        )

    def table(self) -> DataFrame:
        """Return the current archive."""
        return self._archive().read()

    def _archive(self) -> KeyedTable:
        return self._table(
            "archive",
            "post_id bigint",
            "text string, lang string, created_at timestamp, first_received_at timestamp, "
            "last_received_at timestamp, deliveries bigint",
        )


@dataclass(frozen=True)
class TrendingTerms(PostJob):
    """Ranks the top terms by post count per event-time hour. Late posts update past hours."""

    limit: int = 10

    def start(self, deliveries: DataFrame, stopwords: DataFrame) -> StreamingQuery:
        """Start or resume the job. ``stopwords`` is the result of ``stop_words``."""
        stopwords = store(stopwords)
        posts_table = self._table(
            "posts",
            "post_id bigint",
            "received_at timestamp, hour_start timestamp, text string",
        )
        counts_table = self._table(
            "counts", "hour_start timestamp, term string", "post_count bigint"
        )
        hour_start = floor_time("created_at", HOUR_SECONDS).alias("hour_start")

        def deduplicate_posts(df: DataFrame) -> DataFrame:
            return get_earliest_deliveries(df).select(
                "post_id", "received_at", hour_start, "text"
            )

        def process_batch(incoming: DataFrame, batch_id: int) -> None:
            changes = conditional_upsert(
                posts_table, incoming, is_earlier, batch_id
            ).dropna(subset="hour_start")
            tokens = extract_valid_tokens(
                changes.select("hour_start", "change", "text"), stopwords, once=True
            )
            deltas = tokens.selectExpr(
                "hour_start", "token AS term", "change AS post_count"
            )
            hours = store(
                add_to_totals(counts_table, deltas, batch_id)
                .select("hour_start")
                .distinct()
            )

            counts = counts_table.read(before=batch_id + 1, among=hours)
            top_terms = top_n_per_group(
                counts, ["hour_start"], [F.desc("post_count"), "term"], self.limit
            )
            entries = F.collect_list(F.struct("rank", "term", "post_count")).alias(
                "entries"
            )
            self._ranking().upsert(
                top_terms.groupBy("hour_start").agg(entries), batch_id
            )

        return self._run(deliveries, process_batch, prepare=deduplicate_posts)

    def table(self) -> DataFrame:
        """Return the current ranking: ``hour_start``, ``rank``, ``term`` and ``post_count``."""
        ranking = self._ranking().read().select("hour_start", F.inline("entries"))
        return ranking.where("post_count > 0")

    def _ranking(self) -> KeyedTable:
        value_schema = (
            "entries array<struct<rank: int, term: string, post_count: bigint>>"
        )
        return self._table("ranking", "hour_start timestamp", value_schema)
