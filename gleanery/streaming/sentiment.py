"""Streaming jobs that track the sentiment of posts about a topic."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.formats import format_result_json
from gleanery.functions.posts import TRACKED_PHRASES, place_label
from gleanery.functions.sentiment import Vote, majority_vote
from gleanery.operators.balance import get_full_parallelism
from gleanery.operators.posts import filter_posts, get_earliest_deliveries, score_texts
from gleanery.sources.keyed_table import JsonLog, KeyedTable
from gleanery.sources.scratch import store
from gleanery.streaming.increments import (
    add_to_totals,
    conditional_upsert,
    flag_new_keys,
)
from gleanery.streaming.posts import PostJob, batch_start, content_digest, is_earlier

# Heavily duplicated deliveries are split into chunks of this size and written in parallel.
COPIES_PER_LOT = 10_000

_RESULT_SCHEMA = "batch_start timestamp, Tweet string, place string, ratings double"
_LOG_SCHEMAS = {
    "counts": "batch_start timestamp, kept bigint",
    "scored": _RESULT_SCHEMA,
    "history": _RESULT_SCHEMA,
}


class TopicHistory(PostJob):
    """Scores every matching delivery and writes three JSON Lines logs to ``output_path``.

    Deliveries are assigned to ten-second batch windows by ``received_at``, so the output does not
    depend on micro-batch boundaries. Post IDs are not required.
    """

    needs_ids = False

    def start(
        self,
        deliveries: DataFrame,
        vocabulary: DataFrame,
        phrases: Sequence[str] = TRACKED_PHRASES,
        vote: Vote = majority_vote,
    ) -> StreamingQuery:
        """Start or resume the job. Duplicates are detected no matter how late they arrive.

        Args:
            vocabulary: the result of ``build_vocabulary``, used unchanged for the whole run.
        """
        vocabulary = store(vocabulary)
        keys = ["batch_start", "digest"]

        def select_matching_posts(df: DataFrame) -> DataFrame:
            digest = content_digest().alias("digest")
            place = place_label().alias("place")
            return filter_posts(df, phrases).select(
                batch_start(), digest, place, "text"
            )

        def score_posts(df: DataFrame) -> DataFrame:
            content_exprs = [
                F.any_value(name).alias(name) for name in ("place", "text")
            ]
            deduplicated = df.groupBy(*keys).agg(
                *content_exprs, F.count("*").alias("copies")
            )
            scored = score_texts(deduplicated, vocabulary, keys, vote)
            return scored.selectExpr(
                *keys, "text AS tweet", "place", "vote AS ratings", "copies"
            )

        def process_batch(scored: DataFrame, batch_id: int) -> None:
            results = flag_new_keys(self._seen(), scored, batch_id)
            line_expr = format_result_json("batch_start")
            counts = results.groupBy("batch_start").agg(F.sum("copies").alias("kept"))
            self.log("counts").append(counts, F.to_json(F.struct("*")), batch_id)
            self.log("scored").append(_explode_copies(results), line_expr, batch_id)
            self.log("history").append(results.where("is_new"), line_expr, batch_id)

        return self._run_narrowed(
            deliveries, select_matching_posts, score_posts, process_batch
        )

    def log(self, name: str) -> JsonLog:
        """Return the named log: ``counts``, ``scored`` or ``history``."""
        return self._log(name, _LOG_SCHEMAS[name])

    def counts(self) -> DataFrame:
        """Return the number of matching deliveries (``kept``) per batch window."""
        return (
            self.log("counts")
            .read()
            .groupBy("batch_start")
            .agg(F.sum("kept").alias("kept"))
        )

    def scored(self) -> DataFrame:
        """Return ``batch_start``, ``tweet``, ``place`` and ``ratings`` per matching delivery."""
        return self.log("scored").read().withColumnRenamed("Tweet", "tweet")

    def history(self) -> DataFrame:
        """Return the rows of ``scored``, deduplicated within but not across batch windows."""
        return self.log("history").read().withColumnRenamed("Tweet", "tweet")

    def totals(self) -> DataFrame:
        """Count ``deliveries`` per ``tweet``, ``place`` and ``ratings`` over all batch windows."""
        by_post = self.scored().groupBy("tweet", "place", "ratings")
        return by_post.agg(F.count("*").alias("deliveries"))


def _explode_copies(results: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    chunk_size = COPIES_PER_LOT
    skewed_chunks = (
        results.where(F.col("copies") > chunk_size)
        .withColumn("done", F.expr(f"explode(sequence(0, copies - 1, {chunk_size}))"))
        .withColumn("copies", F.expr(f"least(copies - done, {chunk_size})"))
        .repartition(get_full_parallelism(results), "done")
    )
    chunks = results.where(F.col("copies") <= chunk_size).unionByName(
        skewed_chunks.drop("done")
    )
    return chunks.withColumn("copy", F.expr("explode(sequence(1, copies))"))


@dataclass(frozen=True)
class SentimentWindows(PostJob):
    """Counts distinct posts by sentiment vote over sliding event-time windows.

    Only a post's earliest delivery is counted. If it arrives out of order, the previously counted
    delivery is retracted.
    """

    length: str = "10 minutes"
    slide: str = "5 minutes"
    late_after_seconds: int = 600

    def start(
        self,
        deliveries: DataFrame,
        vocabulary: DataFrame,
        phrases: Sequence[str] = TRACKED_PHRASES,
        vote: Vote = majority_vote,
    ) -> StreamingQuery:
        """Start or resume the job."""
        posts_table = self._table(
            "posts",
            "post_id bigint",
            "received_at timestamp, created_at timestamp, vote double",
        )
        vocabulary = store(vocabulary)
        delay_micros = F.unix_micros("received_at") - F.unix_micros("created_at")

        def score_posts(df: DataFrame) -> DataFrame:
            scored = score_texts(
                get_earliest_deliveries(df, phrases), vocabulary, ["post_id"], vote
            )
            return scored.selectExpr(
                "post_id",
                "received_at",
                "created_at",
                "IF(text IS NULL, NULL, vote) AS vote",
            )

        def process_batch(incoming: DataFrame, batch_id: int) -> None:
            changes = conditional_upsert(posts_table, incoming, is_earlier, batch_id)
            deltas = (
                changes.where("vote IS NOT NULL AND created_at IS NOT NULL")
                .withColumn("window", F.window("created_at", self.length, self.slide))
                .withColumn(
                    "is_late", delay_micros > self.late_after_seconds * 1_000_000
                )
                .selectExpr(
                    "window.start AS window_start",
                    "change * int(NOT is_late AND vote > 0) AS positive",
                    "change * int(NOT is_late AND vote = 0) AS neutral",
                    "change * int(NOT is_late AND vote < 0) AS negative",
                    "change * int(is_late) AS late",
                )
            )
            add_to_totals(self._windows(), deltas, batch_id)

        return self._run(deliveries, process_batch, prepare=score_posts)

    def table(self) -> DataFrame:
        """Return on-time post counts by sentiment and the ``late`` count per ``window_start``."""
        return self._windows().read().where("positive + neutral + negative + late > 0")

    def _windows(self) -> KeyedTable:
        value_schema = "positive bigint, neutral bigint, negative bigint, late bigint"
        return self._table("windows", "window_start timestamp", value_schema)
