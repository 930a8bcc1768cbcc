"""Test that each streaming job matches its reference SQL despite out-of-order input and failures."""

import os
import random
from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from gleanery.operators import pairs
from gleanery.plans import streams_sql
from gleanery.plans.inputs import load_stop_words, load_vocabulary
from gleanery.plans.ratings_sql import (
    DELIVERED_RATINGS,
    MERGED_RATINGS,
    PARSED_RATING_LINES,
)
from gleanery.sources import filesystem, keyed_table
from gleanery.sources.ratings import read_rating_stream
from gleanery.sources.tables import read_table, stream_table
from gleanery.streaming import sentiment
from gleanery.streaming.crawl import PhraseCounts
from gleanery.streaming.pairs import PairSupport
from gleanery.streaming.posts import BatchMetrics, PostArchive, TrendingTerms
from gleanery.streaming.ratings import ItemRatingTotals, StreamingRecommendations
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    write_text,
)


@dataclass
class CrashRecoveryHarness:
    """Streams a table to a job in three out-of-order micro-batches, injecting a failure in the second."""

    spark: SparkSession
    tables: str
    folder: Path
    monkeypatch: pytest.MonkeyPatch

    @property
    def output(self) -> str:
        return str(self.folder / "out")

    def run(
        self,
        table_name: str,
        start_query: Callable[..., object],
        *static_dfs: DataFrame,
    ) -> None:
        table = pq.read_table(Path(self.tables, f"{table_name}.parquet"))
        input_dir = self.folder / f"{table_name}.parquet"
        input_dir.mkdir()

        def write_input_file(part: int) -> None:
            pq.write_table(
                table.take(list(range(part, len(table), 3))), input_dir / f"{part}"
            )
            os.utime(input_dir / f"{part}", (part + 1, part + 1))

        def run_query() -> None:
            stream = stream_table(
                self.spark, str(self.folder), table_name, maxFilesPerTrigger="1"
            )
            start_query(stream, *static_dfs).awaitTermination()

        def rename_and_crash(*args) -> None:
            original_rename(*args)
            raise OSError("lost after the first write")

        write_input_file(0)
        run_query()
        write_input_file(1)
        write_input_file(2)
        original_rename = filesystem.rename
        with self.monkeypatch.context() as patch:
            patch.setattr(filesystem, "rename", rename_and_crash)
            with pytest.raises(
                StreamingQueryException, match="lost after the first write"
            ):
                run_query()
        run_query()


@pytest.fixture
def ordeal(spark, odd_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLDERS_PER_MERGE", 2)
    return CrashRecoveryHarness(spark, odd_folder, tmp_path, monkeypatch)


def test_topic_history(spark, odd_folder, ordeal, monkeypatch):
    monkeypatch.setattr(sentiment, "COPIES_PER_LOT", 1)
    job = sentiment.TopicHistory(spark, ordeal.output, interval=None)
    ordeal.run("posts", job.start, load_vocabulary(spark, odd_folder))
    assert_matches_sql(job.history(), streams_sql.TOPIC_HISTORY, odd_folder)
    assert_matches_sql(job.scored(), streams_sql.SCORED_DELIVERIES, odd_folder)
    counts_sql = (
        f"SELECT batch_start, kept FROM ({streams_sql.BATCH_COUNTS}) WHERE kept > 0"
    )
    assert_matches_sql(job.counts(), counts_sql, odd_folder)


def test_batch_metrics(spark, odd_folder, ordeal):
    job = BatchMetrics(spark, ordeal.output, interval=None)
    ordeal.run("posts", job.start)
    assert_matches_sql(job.table(), streams_sql.BATCH_COUNTS, odd_folder)


def test_sentiment_windows(spark, odd_folder, ordeal):
    job = sentiment.SentimentWindows(spark, ordeal.output, interval=None)
    ordeal.run("posts", job.start, load_vocabulary(spark, odd_folder))
    assert_matches_sql(job.table(), streams_sql.SENTIMENT_WINDOWS, odd_folder)


def test_trending_terms(spark, odd_folder, ordeal):
    job = TrendingTerms(spark, ordeal.output, interval=None)
    ordeal.run("posts", job.start, load_stop_words(spark, odd_folder))
    assert_matches_sql(job.table(), streams_sql.TRENDING_TERMS, odd_folder)


def test_phrase_counts(spark, odd_folder, ordeal):
    job = PhraseCounts(spark, ordeal.output, interval=None)
    ordeal.run("crawl_lines", job.start)
    assert_matches_sql(job.table(), streams_sql.FEELING_COUNTS, odd_folder)


def test_pair_support(spark, odd_folder, ordeal):
    job = PairSupport(spark, ordeal.output, interval=None)
    ordeal.run("ratings", job.start)
    assert_matches_sql(job.table(), streams_sql.PAIR_SUPPORT, odd_folder)


def test_pair_support_stays_exact_as_large_baskets_grow(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 4)
    rng = random.Random(2)
    rows = [
        (f"u{n}", item)
        for n in range(16)
        for item in rng.sample("abcdefghijkl", n % 9 + 3)
    ]
    rng.shuffle(rows)
    job = PairSupport(spark, str(tmp_path / "out"), interval=None, min_support=6)
    baskets = defaultdict(set)
    for part, batch_rows in enumerate([rows[:70], rows[60:-3], rows[-3:]]):
        write_text(tmp_path / f"in/{part}.csv", map(",".join, batch_rows))
        job.start(read_rating_stream(spark, str(tmp_path / "in"))).awaitTermination()
        for user, item in batch_rows:
            baskets[user].add(item)
        pair_counts = Counter(
            pair
            for basket in baskets.values()
            for pair in combinations(sorted(basket), 2)
        )
        assert_rows_equal(
            job.table(), [(*pair, n) for pair, n in pair_counts.items() if n >= 6]
        )

    # Three new user-item rows update at most one count per pair they form within their baskets.
    assert (
        spark.read.parquet(str(max(tmp_path.glob("out/counts/0*")))).count() <= 3 * 10
    )


def test_recommendations_reflect_latest_ratings(spark, odd_folder, ordeal):
    profiles_sql = f"SELECT * FROM ({MERGED_RATINGS}) SEMI JOIN {DELIVERED_RATINGS} USING (user_id)"
    profiles = defaultdict(dict)
    for user, item, rating, *_ in run_sql(profiles_sql, odd_folder):
        profiles[user][f"like {item}"] = rating
    neighbors = {neighbor for profile in profiles.values() for neighbor in profile}
    rows = [(neighbor.removeprefix("like "), neighbor, 0.5) for neighbor in neighbors]
    model = spark.createDataFrame(
        rows, "item_id string, neighbor_id string, similarity double"
    )

    job = StreamingRecommendations(spark, ordeal.output, interval=None, limit=2)
    ordeal.run(
        "rating_lines", job.start, model, read_table(spark, odd_folder, "ratings")
    )
    expected = [
        (user, rank, item, profile[item], 0.5)
        for user, profile in profiles.items()
        for rank, item in enumerate(
            sorted(profile, key=lambda item: (-profile[item], item))[:2], start=1
        )
    ]
    assert_rows_equal(job.table(), expected)


def test_topic_history_reads_source_once_without_stateful_operators(
    spark, odd_folder, tmp_path
):
    job = sentiment.TopicHistory(spark, str(tmp_path), interval=None)
    query = job.start(
        stream_table(spark, odd_folder, "posts"), load_vocabulary(spark, odd_folder)
    )
    query.awaitTermination()
    assert (
        query.lastProgress.numInputRows
        == read_table(spark, odd_folder, "posts").count()
    )
    assert not query.lastProgress.stateOperators


def test_post_archive(spark, odd_folder, ordeal):
    job = PostArchive(spark, ordeal.output, interval=None)
    ordeal.run("posts", job.start)
    input_rows = collect_rows(
        read_table(spark, odd_folder, "posts").drop("latitude", "longitude")
    )
    expected = []
    for post_id in {row[0] for row in input_rows}:
        post_rows = sorted(
            (row for row in input_rows if row[0] == post_id), key=lambda row: row[-1]
        )
        expected.append((*post_rows[0], post_rows[-1][-1], len(post_rows)))
    assert_rows_equal(job.table(), expected)


def test_item_rating_totals(spark, odd_folder, ordeal):
    job = ItemRatingTotals(spark, ordeal.output, interval=None)
    ordeal.run("rating_lines", job.start)
    parsed_rows = run_sql(
        f"{PARSED_RATING_LINES} ORDER BY file_name, line_no", odd_folder
    )
    latest_ratings = {}
    for _, _, user, item, rating, _, status in parsed_rows:
        if status == "ok":
            latest_ratings.setdefault(item, {})[user] = rating
    totals = [
        (item, len(ratings), sum(ratings.values()) / len(ratings))
        for item, ratings in latest_ratings.items()
    ]
    assert_rows_equal(job.table(), totals)
    rejected_rows = [(*row[:2], row[-1]) for row in parsed_rows if row[-1] != "ok"]
    assert_rows_equal(job.quarantine().drop("line"), rejected_rows)
