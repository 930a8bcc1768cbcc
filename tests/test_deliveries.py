"""Tests that delivery ingestion is idempotent, order-independent and recoverable after failure."""

import csv

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleanery.jobs.deliveries import CurrentRatings, RefreshedTable, load_rating_files
from gleanery.operators.deliveries import parse_rating_lines
from gleanery.plans.ratings_sql import MERGED_RATINGS
from gleanery.sources import filesystem
from gleanery.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    write_text,
)

FIELDS = st.one_of(
    st.text("a é;1", max_size=3), st.text("a ,", max_size=3).map('"{}"'.format)
)
LINES = st.lists(FIELDS, max_size=6).map(",".join)


def refuse_rename(*_):
    raise OSError("storage went away")


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(LINES, min_size=30, max_size=40))
def test_parsed_fields_match_csv_reader(spark, lines):
    expected = []
    for fields in csv.reader(line for line in lines if line.strip(" ")):
        user, item, _, ts = [field or None for field in [*fields, "", "", ""][:4]]
        expected.append((user, item, ts, len(fields) != 4))
    parsed_df = parse_rating_lines(spark.createDataFrame(lines, "string").toDF("line"))
    assert_rows_equal(
        parsed_df.selectExpr("user_id", "item_id", "ts", "status = 'field_count'"),
        expected,
    )


def test_reload_ingests_only_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    # The malformed lines are synthetic test data.
    write_text(input_dir / "1.csv", ["u,i,4,1", "", "u,i", ",i,4,1", "u,i,five,1"])
    load_rating_files(spark, str(input_dir), output_dir)
    write_text(input_dir / "2.csv", ['u,"a,b", 3 ,'])
    load_rating_files(spark, str(input_dir), output_dir)
    deliveries = load_rating_files(spark, str(input_dir), output_dir)

    assert deliveries.load_count() == 2
    accepted = [("1.csv", 1, "u", "i", 4.0, "1"), ("2.csv", 1, "u", "a,b", 3.0, None)]
    assert_rows_equal(deliveries.accepted(), accepted)
    rejected = [
        (3, "u,i", "field_count"),
        (4, ",i,4,1", "no_id"),
        (5, "u,i,five,1", "no_rating"),
    ]
    assert_rows_equal(
        deliveries.quarantine().select("line_no", "line", "status"), rejected
    )


def test_rejects_duplicate_file_name_with_different_content(spark, tmp_path):
    first_path = write_text(tmp_path / "d1/ratings.csv", ["u,i,4,1"])
    second_path = write_text(tmp_path / "d2/ratings.csv", ["u,i,5,2"])
    deliveries = load_rating_files(spark, first_path, str(tmp_path / "out"))
    for source, output_name in [(second_path, "out"), (f"{tmp_path}/d*", "other")]:
        with pytest.raises(ValueError, match="two deliveries are named 'ratings.csv'"):
            load_rating_files(spark, source, str(tmp_path / output_name))
    assert deliveries.load_count() == 1


def test_merges_are_commutative_and_recover_from_failure(
    spark, odd_folder, tmp_path, monkeypatch
):
    lines_df = read_table(spark, odd_folder, "rating_lines")
    is_first_file = F.col("file_name") == "day 10.csv"
    current_ratings = CurrentRatings(spark, str(tmp_path))
    current_ratings.merge_delivery(lines_df.where(~is_first_file))
    current_ratings.merge_ratings(read_table(spark, odd_folder, "ratings"))

    rows_before_failure = collect_rows(current_ratings.table())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "rename", refuse_rename)
        current_ratings.merge_delivery(lines_df.where(is_first_file))
    assert_rows_equal(current_ratings.table(), rows_before_failure)

    current_ratings.merge_delivery(lines_df.where(is_first_file))
    current_ratings.merge_delivery(lines_df)
    assert_matches_sql(current_ratings.table(), MERGED_RATINGS, odd_folder)


def test_refresh_resumes_after_failure_and_skips_processed_files(spark, tmp_path):
    ratings_df = spark.createDataFrame([("u", "old", 1.0, "1")], SCHEMAS["ratings"])
    lines_df = spark.createDataFrame(
        [("1.csv", 1, "u,new,2,2")], SCHEMAS["rating_lines"]
    )
    build_calls = []

    def build_table(df):
        build_calls.append(df)
        if len(build_calls) == 2:
            raise OSError("storage went away")
        return df.select("item_id")

    table = RefreshedTable(spark, str(tmp_path), build_table)
    with pytest.raises(OSError):
        table.refresh(ratings_df, lines_df)
    assert_rows_equal(table.table(), [("old",)])
    for _ in range(2):
        before_df, after_df = table.refresh(ratings_df, lines_df)
        assert_rows_equal(before_df, [("old",)])
        assert_rows_equal(after_df, [("old",), ("new",)])
    assert len(build_calls) == 3
