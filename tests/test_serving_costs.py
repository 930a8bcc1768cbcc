"""Test that serving limits profile scans and aggregates each non-skewed user's candidates in one task."""

import pytest

from gleanery.operators import balance
from gleanery.sources.lines import read_line_stream
from gleanery.sources.scratch import store
from gleanery.sources.tables import SCHEMAS
from gleanery.streaming.ratings import StreamingRecommendations
from tests.costs import measured
from tests.support import assert_rows_equal, settings, write_text

MODEL_SCHEMA = "item_id string, neighbor_id string, similarity double"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_candidates_are_not_shuffled_individually(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(balance, "HOT_KEY_ROWS", 20)
    neighbor_rows = [("seed", f"n{n:02d}", 0.5) for n in range(50)]
    model = spark.createDataFrame(neighbor_rows, MODEL_SCHEMA)
    hot_user_rows = [("u0", f"n{n:02d}", 3.0, "1") for n in range(30)]
    ratings = spark.createDataFrame(hot_user_rows, SCHEMAS["ratings"])
    write_text(tmp_path / "in/a.csv", [f"u{n},seed,4,2" for n in range(200)])

    job = StreamingRecommendations(spark, str(tmp_path / "out"), interval=None, limit=1)
    lines = read_line_stream(spark, str(tmp_path / "in"))
    broadcast_config = {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    with settings(spark, broadcast_config), measured(spark) as metrics:
        job.start(lines, store(model), ratings).awaitTermination()
    assert_rows_equal(
        job.table(), [(f"u{n}", 1, "n00" if n else "n30", 4.0, 0.5) for n in range(200)]
    )
    assert 200 <= metrics.most_shuffled_rows <= 2 * 200


def test_merged_profiles_are_scanned_once_to_save_and_once_to_generate_candidates(
    spark, tmp_path
):
    model = spark.createDataFrame([("seed", "next", 0.5)], MODEL_SCHEMA)
    existing_rows = [
        (f"u{n}", f"i{item_index}", 3.0, "1")
        for n in range(30)
        for item_index in range(6)
    ]
    ratings = spark.createDataFrame(existing_rows, SCHEMAS["ratings"])
    write_text(tmp_path / "in/a.csv", [f"u{n},seed,4,2" for n in range(20)])

    job = StreamingRecommendations(spark, str(tmp_path / "out"), interval=None)
    lines = read_line_stream(spark, str(tmp_path / "in"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark
    ) as metrics:
        job.start(lines, store(model), ratings).awaitTermination()
    assert_rows_equal(job.table(), [(f"u{n}", 1, "next", 4.0, 0.5) for n in range(20)])
    assert metrics.scans.count(20 * 7) == 2


def test_upserts_only_incoming_keys_despite_nulls_duplicates_and_malformed_lines(
    spark, tmp_path
):
    model = store(
        spark.createDataFrame([("a", "x", 0.5), ("b", "y", 0.5)], MODEL_SCHEMA)
    )
    existing_rows = [("u", "a", 5.0, "9"), ("u", "b", 1.0, None), (None, "a", 2.0, "1")]
    ratings = spark.createDataFrame(
        [*existing_rows, *existing_rows, ("u", None, 2.0, "1")], SCHEMAS["ratings"]
    )
    job = StreamingRecommendations(spark, str(tmp_path / "out"), interval=None)
    # The malformed lines are synthetic test data.
    for part, lines in enumerate([["u,a,2,3", "v,b,4,", "v,b,4,"], [",a,4,1", "u,b"]]):
        write_text(tmp_path / f"in/{part}.csv", lines)
        job.start(
            read_line_stream(spark, str(tmp_path / "in")), model, ratings
        ).awaitTermination()

    expected_recommendations = [
        ("u", 1, "x", 5.0, 0.5),
        ("u", 2, "y", 1.0, 0.5),
        ("v", 1, "y", 4.0, 0.5),
    ]
    assert_rows_equal(job.table(), expected_recommendations)
    upserted_df = spark.read.parquet(str(tmp_path / "out/profiles/*")).where(
        "_version > 0"
    )
    expected_upserts = [("u", "a", 5.0, True), ("v", "b", 4.0, False)]
    assert_rows_equal(
        upserted_df.select("user_id", "item_id", "rating", "was_stored"),
        expected_upserts,
    )
