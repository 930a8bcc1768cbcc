"""Tests that streaming pair counts shuffle at most one row per interaction and reread few rows."""

from itertools import combinations

from gleanery.operators import pairs
from gleanery.sources.ratings import read_rating_stream
from gleanery.streaming.pairs import PairSupport
from tests.costs import measured
from tests.support import assert_rows_equal, write_text


def test_first_batch_does_not_shuffle_individual_pairs(spark, tmp_path):
    items = [f"i{n:03d}" for n in range(100)]
    lines = [f"{user},{item}" for user in "uv" for item in items]
    write_text(tmp_path / "in/a.csv", lines)
    job = PairSupport(spark, str(tmp_path / "out"), interval=None, min_support=2)
    with measured(spark) as costs:
        job.start(read_rating_stream(spark, str(tmp_path / "in"))).awaitTermination()
    assert_rows_equal(job.table(), [(*pair, 2) for pair in combinations(items, 2)])
    assert costs.most_shuffled_rows == len(lines)


def test_avoids_rereading_infrequent_pairs_and_empty_block_lookups(spark, tmp_path):
    items = [f"i{n:03d}" for n in range(900)]
    shared_items = items[::30]
    lines = [
        f"{user},{item}"
        for user in "uvwx"
        for item in (items if user == "u" else shared_items)
    ]
    write_text(tmp_path / "in/a.csv", lines)
    job = PairSupport(spark, str(tmp_path / "out"), interval=None, min_support=4)
    with measured(spark) as costs:
        job.start(read_rating_stream(spark, str(tmp_path / "in"))).awaitTermination()
    assert_rows_equal(
        job.table(), [(*pair, 4) for pair in combinations(shared_items, 2)]
    )
    pair_count = 900 * 899 // 2
    assert spark.read.parquet(str(tmp_path / "out/counts/*")).count() == pair_count
    assert sum(costs.scans) < pair_count / 4
    # Hot item detection is the only stage that produces no rows.
    assert costs.idle_stages <= 1


def test_saved_interactions_are_deduplicated_and_exclude_null_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 2)
    job = PairSupport(spark, str(tmp_path / "out"), interval=None, min_support=3)
    # The lines with a missing ID are synthetic test data.
    first_batch = [
        "u,a",
        "u,b",
        "u,c",
        "u,c",
        "v,a",
        "v,b",
        "w,a",
        "w,b",
        "w,b",
        "x,a",
        ",a",
        "x,",
    ]
    for batch_id, lines in enumerate([first_batch, ["u,a", "v,a", ",b"]]):
        write_text(tmp_path / f"in/{batch_id}.csv", lines)
        job.start(read_rating_stream(spark, str(tmp_path / "in"))).awaitTermination()

    assert_rows_equal(job.table(), [("a", "b", 3)])
    saved_df = spark.read.parquet(str(tmp_path / "out/holdings/*"))
    expected = [
        (user, item, user == "u") for user, item in "ua ub uc va vb wa wb xa".split()
    ]
    assert_rows_equal(saved_df.select("user_id", "item_id", "is_aside"), expected)
