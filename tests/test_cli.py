"""End-to-end tests for each CLI command. All posts and texts are synthetic."""

import json
import os
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest

from gleanery.cli import main
from gleanery.jobs.baskets import itemset_table
from gleanery.jobs.deliveries import CurrentRatings
from gleanery.sources.ratings import DeliveryFolder
from gleanery.streaming.crawl import PhraseCounts
from gleanery.streaming.pairs import PairSupport
from gleanery.streaming.posts import BatchMetrics, PostArchive, TrendingTerms
from gleanery.streaming.ratings import ItemRatingTotals, StreamingRecommendations
from gleanery.streaming.sentiment import SentimentWindows, TopicHistory
from tests.support import assert_rows_equal, read_output_lines, write_text

NOON = datetime(2025, 3, 1, 12)
TWO_CLUSTER_LINES = [
    f"u{n},{item},5,1" for n in range(20) for item in ("abcde" if n < 10 else "vwxyz")
]
LOADERS = SimpleNamespace(unknown=lambda: "{}_X".format)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def post(post_id: int, text: str, received_at: str = "2025-03-01T12:00:01Z") -> str:
    timestamps = {"created_at": "2025-03-01T12:00:00Z", "received_at": received_at}
    return json.dumps({"post_id": post_id, "text": text, "lang": "en", **timestamps})


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    posts = [
        post(1, "the derby good"),
        post(2, "the derby good"),
        post(3, "RT derby"),
        "{broken",
    ]
    write_text(
        input_dir / "posts/1.json",
        [*posts, post(4, "derby bad", "2025-03-02T00:00:00Z")],
    )
    write_text(
        input_dir / "ratings/1.csv",
        ["u,a,1,1", "u,a,3,2", "u,b,4,1", "v,a,5,1", "v,b,x,1"],
    )
    write_text(
        input_dir / "crawl/1.txt", ["I feel good", "i feel good b a", "i feel bad"]
    )
    write_text(input_dir / "stops", ["the,a"])
    polarity_path = write_text(
        input_dir / "polarity", ["good\t-1", "good\t1", "bad\t-1", "the\t-5"]
    )
    main(["lexicon", str(input_dir / "lexicon"), "--polarity", polarity_path], spark)
    return input_dir


def scoring_options(input_dir) -> list:
    return [
        "--lexicon",
        input_dir / "lexicon",
        "--stop-words",
        input_dir / "stops",
        "--phrases",
        "Derby",
    ]


def topic_options(input_dir) -> list:
    word_list_options = [
        "--polarity",
        input_dir / "polarity",
        "--stop-words",
        input_dir / "stops",
    ]
    return [*word_list_options, "--once", "--phrases", "derby"]


def test_rules(run, tmp_path, out):
    run("rules", write_text(tmp_path / "ratings.csv", TWO_CLUSTER_LINES), out)
    report = read_output_lines(out)
    assert len(report) == 43 and report[:4] == [
        "Total number of frequent k=2 pairs are 20",
        "Total number of frequent k=3 pairs are 20",
        "Total number of frequent k=4 pairs are 10",
        "{ Association Rule : b,c,d}->a with confidence : 1.0 and interest : 0.5",
    ]


def test_rules_counts_duplicates_and_writes_single_file(run, tmp_path, out):
    ratings_path = write_text(
        tmp_path / "ratings.csv", [*TWO_CLUSTER_LINES, *["u0,a,5,1"] * 5]
    )
    run("rules", ratings_path, out, "--count-repeats", "--single-file")
    assert len(list(out.glob("part-*"))) == 1
    assert read_output_lines(out)[2:7] == [
        "Total number of frequent k=4 pairs are 10",
        "{ Association Rule : b,c,d}->a with confidence : 1.5 and interest : 0.75",
        "{ Association Rule : a,c,d}->b with confidence : 1.0 and interest : 0.5",
        "{ Association Rule : a,b,d}->c with confidence : 1.0 and interest : 0.5",
        "{ Association Rule : a,b,c}->d with confidence : 1.0 and interest : 0.5",
    ]


def test_predict(run, tmp_path, out):
    lines = ["u,t,5,1", "v,t,1,1", "u,a,4,1", "v,a,2,1", "w,a,3,1"]
    args = [
        write_text(tmp_path / "r.csv", lines),
        out,
        "--item-rows",
        1,
        "--user-rows",
        1,
    ]
    run("predict", *args, "--target", "t", "--least-similar", "--single-file")
    assert len(list(out.glob("part-*"))) == 1
    assert read_output_lines(out) == [
        "Rating for Item:t by userID : w is -> 3.0",
        "Rating for Item:t by userID : u is -> 5.0",
        "Rating for Item:t by userID : v is -> 1.0",
    ]
    run("predict", *args, "--target", "absent")
    assert read_output_lines(out) == []


def test_neighbors(spark, run, tmp_path, out):
    lines = [
        f"u{user},i{item},{user % 5},1" for user in range(25) for item in range(10)
    ]
    run("neighbors", write_text(tmp_path / "ratings.csv", lines), out)
    assert spark.read.parquet(str(out)).where("similarity = 1").count() == 90


def test_load_ratings(spark, run, inputs, out):
    run("load-ratings", inputs / "ratings", out)
    assert_rows_equal(
        DeliveryFolder(spark, str(out)).quarantine().select("line"), [("v,b,x,1",)]
    )


def test_merge_ratings(spark, run, inputs, out):
    run("merge-ratings", inputs / "ratings", out)
    assert_rows_equal(
        CurrentRatings(spark, str(out)).table().select("rating"),
        [(3.0,), (4.0,), (5.0,)],
    )


def test_refresh(spark, run, tmp_path, out):
    lines = [f"u{user},{item},5,1" for user in range(10) for item in "abcde"]
    input_paths = write_text(tmp_path / "old", lines[1:]), write_text(
        tmp_path / "new", lines[:1]
    )
    run("refresh", "itemsets", *input_paths, out)
    table = itemset_table(spark, str(out))
    assert (table.table(age=1).count(), table.table().count()) == (0, 25)


def test_backfill_overwrites_only_selected_day_partitions(spark, run, inputs, out):
    def read_scored_posts(day: str) -> list[tuple]:
        records = map(json.loads, read_output_lines(out / f"day={day}"))
        return [
            (record["Tweet"], record["ratings"], record["place"]) for record in records
        ]

    args = ["backfill", inputs / "posts", out, *scoring_options(inputs)]
    run(*args)
    assert read_scored_posts("2025-03-02") == [("derby bad", -1.0, "NONE")]
    original_files = sorted(out.glob("day=2025-03-01/*"))
    run(*args, "--vote", "hashtag", "--days", "2025-03-02")
    assert read_scored_posts("2025-03-02") == [("derby bad", 0.0, "NONE")]
    assert read_scored_posts("2025-03-01") == [("the derby good", 1.0, "NONE")] * 2
    assert sorted(out.glob("day=2025-03-01/*")) == original_files
    quarantine_df = spark.read.parquet(str(out / "_quarantine/records"))
    assert_rows_equal(quarantine_df.drop("received_at"), [("unreadable", "{broken")])


def test_phrases(run, inputs, tmp_path, out):
    manifest_path = write_text(tmp_path / "manifest", ["1.txt"] * 3)
    run(
        "phrases",
        manifest_path,
        out,
        "--prefix",
        f"{inputs}/crawl/",
        "--files",
        2,
        "--above",
        2,
    )
    assert read_output_lines(out) == ["(good,4)"]


def test_words(run, inputs, out):
    run("words", inputs / "crawl", out)
    assert read_output_lines(out) == [
        "(a,1)",
        "(b,1)",
        "(bad,1)",
        "(feel,3)",
        "(good,2)",
        "(i,3)",
    ]


def test_tag_with_rules_and_trained_model(run, odd_folder, tmp_path, out):
    corpus_path = write_text(tmp_path / "corpus", ["The film drags", "The  film drags"])
    run(
        "tag",
        corpus_path,
        out,
        "rules",
        f"{odd_folder}/tag_rules.parquet",
        "--single-file",
    )
    assert read_output_lines(out) == ["(The_DT film_NN drags_NNS,2)"]
    run("train-tagger", f"{odd_folder}/tagged_sentences.parquet", tmp_path / "model")
    run("tag", corpus_path, out, "model", tmp_path / "model")
    assert read_output_lines(out) == ["(The_DT film_NN drags_VBZ,2)"]


def test_tag_with_python_tagger(run, tmp_path, out):
    corpus_path = write_text(tmp_path / "corpus", ["film", "film"])
    run("tag", corpus_path, out, "python", f"{__name__}:LOADERS.unknown")
    assert read_output_lines(out) == ["(film_X,2)"]


def test_coordinates(run, tmp_path, out):
    rows = [
        {"label": "m", "row_idx": index, "cells": row}
        for index, row in enumerate([[1, 0], [2, 3]])
    ]
    run(
        "coordinates",
        write_text(tmp_path / "m", map(json.dumps, rows)),
        out,
        "--format",
        "json",
    )
    assert sorted(read_output_lines(out)) == [
        "((m,0,0),1.0)",
        "((m,1,0),2.0)",
        "((m,1,1),3.0)",
    ]


def test_stream_topic(run, inputs, out):
    run("stream-topic", inputs / "posts", out, *topic_options(inputs))
    history = [json.loads(line) for line in read_output_lines(out / "history")]
    scored_posts = sorted(
        (record["Tweet"], record["ratings"], record["place"]) for record in history
    )
    assert scored_posts == [
        ("derby bad", -1.0, "NONE"),
        ("the derby good", 1.0, "NONE"),
    ]
    assert len(read_output_lines(out / "scored")) == 3


def test_stream_mood(spark, run, inputs, out):
    run("stream-mood", inputs / "posts", out, "--once", *scoring_options(inputs))
    assert_rows_equal(
        SentimentWindows(spark, str(out)).table().drop("window_start"),
        [(2, 0, 0, 1)] * 2,
    )


def test_stream_trends(spark, run, inputs, out):
    run(
        "stream-trends",
        inputs / "posts",
        out,
        "--once",
        "--stop-words",
        inputs / "stops",
    )
    expected = [(NOON, 1, "derby", 3), (NOON, 2, "good", 2), (NOON, 3, "bad", 1)]
    assert_rows_equal(TrendingTerms(spark, str(out)).table(), expected)


def test_stream_metrics(spark, run, inputs, out):
    run("stream-metrics", inputs / "posts", out, "--once", "--phrases", "derby")
    expected = [(NOON, 3, 2, 1), (datetime(2025, 3, 2), 1, 1, 1)]
    assert_rows_equal(BatchMetrics(spark, str(out)).table(), expected)


def test_history_ignores_duplicate_arriving_nine_days_late(
    spark, run, inputs, tmp_path, out
):
    posts = [post(1, "derby good"), post(2, "derby", "2025-03-10T12:00:00Z")]
    for index, lines in enumerate([posts, posts[:1]]):
        write_text(tmp_path / f"in/{index}.json", lines)
        run("stream-topic", tmp_path / "in", out, *topic_options(inputs))
    first_row = (NOON, "derby good", "NONE", 1.0)
    later_row = (NOON.replace(day=10), "derby", "NONE", 0.0)
    assert_rows_equal(TopicHistory(spark, str(out)).history(), [first_row, later_row])
    assert_rows_equal(
        TopicHistory(spark, str(out)).scored(), [first_row, first_row, later_row]
    )


def test_posts_without_ids_or_timestamps_are_scored_or_quarantined(
    spark, run, inputs, tmp_path, out
):
    incomplete_post = json.dumps(
        {"text": "derby bad", "lang": "en", "latitude": 51.0, "longitude": 0.5}
    )
    input_path = write_text(
        tmp_path / "in/1.json", [incomplete_post, "{broken", incomplete_post]
    )
    os.utime(input_path, (0, NOON.replace(tzinfo=UTC).timestamp()))
    run("stream-topic", tmp_path / "in", out, *topic_options(inputs))
    topic = TopicHistory(spark, str(out))
    assert_rows_equal(topic.history(), [(NOON, "derby bad", "51.0 0.5", -1.0)])
    assert_rows_equal(topic.totals(), [("derby bad", "51.0 0.5", -1.0, 2)])
    assert_rows_equal(topic.quarantine(), [(NOON, "unreadable", "{broken")])

    run("stream-archive", tmp_path / "in", tmp_path / "archive", "--once")
    error_counts_df = PostArchive(spark, str(tmp_path / "archive")).fault_counts()
    assert_rows_equal(
        error_counts_df, [(NOON, "unreadable", 1), (NOON, "no_post_id", 2)]
    )


def test_stream_archive(spark, run, inputs, out):
    run("stream-archive", inputs / "posts", out, "--once")
    assert_rows_equal(
        PostArchive(spark, str(out)).table().select("post_id"), [(1,), (2,), (3,), (4,)]
    )


def test_stream_phrases(spark, run, inputs, out):
    run("stream-phrases", inputs / "crawl", out, "--once")
    assert_rows_equal(PhraseCounts(spark, str(out)).table(above=1), [("good", 2, 1)])


def test_stream_ratings(spark, run, inputs, out):
    run("stream-ratings", inputs / "ratings", out, "--once")
    assert_rows_equal(
        ItemRatingTotals(spark, str(out)).table(), [("a", 2, 4.0), ("b", 1, 4.0)]
    )


def test_recommendations_are_replaced_when_user_rates_again(spark, run, tmp_path, out):
    model_df = spark.createDataFrame(
        [("a", "b", 0.5)], ["item_id", "neighbor_id", "similarity"]
    )
    model_df.write.parquet(str(tmp_path / "model"))
    ratings_path = write_text(tmp_path / "stored.csv", ["u,a,2,5"])
    options = ["--model", tmp_path / "model", "--ratings", ratings_path]
    batches = [
        (
            ["u,a,1,4", "new,a,4,1"],
            [("u", 1, "b", 2.0, 0.5), ("new", 1, "b", 4.0, 0.5)],
        ),
        (["u,a,3,6", "new,b,4,2"], [("u", 1, "b", 3.0, 0.5)]),
    ]
    for index, (lines, expected) in enumerate(batches):
        write_text(tmp_path / f"in/{index}.csv", lines)
        run("stream-recommendations", tmp_path / "in", out, "--once", *options)
        assert_rows_equal(StreamingRecommendations(spark, str(out)).table(), expected)


def test_stream_pairs(spark, run, inputs, out):
    run("stream-pairs", inputs / "ratings", out, "--once", "--min-support", 2)
    assert_rows_equal(PairSupport(spark, str(out)).table(), [("a", "b", 2)])


def test_query(spark, run, odd_folder, out):
    run("query", "matrix.usage_spend_product", odd_folder, out)
    assert_rows_equal(
        spark.read.parquet(str(out)), [(0, 0, 0.5), (0, 1, 4.0), (2, 0, 3.0)]
    )
