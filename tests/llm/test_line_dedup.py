"""Tests for line-level deduplication, checked against a brute-force sliding window."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gleanery.llm import queries, queries_sql
from gleanery.llm.line_dedup import remove_repeated_lines
from tests.llm.brute_force import remove_duplicate_lines
from tests.llm.corpora import (
    create_corpus_df,
    build_corpus,
    generate_text,
    create_dirty_corpus_df,
)
from tests.support import assert_matches_sql, assert_rows_equal


def test_removes_duplicate_three_line_windows(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\n b\r\n\nc\nd\ny", 3: "a\nb\nz", 4: "q\nq\nq\nq"}
    texts |= {5: None, 6: ""}
    expected = [
        (1, "a\nb\nc\nd", 4, 0, ()),
        (2, "x\n\ny", 6, 3, (1, 3, 4)),
        (3, "a\nb\nz", 3, 0, ()),
        (4, "q", 4, 3, (1, 2, 3)),
        (5, None, 0, 0, ()),
        (6, "", 0, 0, ()),
    ]
    assert_rows_equal(
        remove_repeated_lines(create_dirty_corpus_df(spark, texts), 3), expected
    )


def test_query_and_sql_remove_one_and_two_line_duplicates(spark, tmp_path):
    # Synthetic test data.
    passage = generate_text(60, 1)
    texts = {
        1: passage,
        2: passage,
        3: f"a\nb\n{passage}\nc",
        4: "x\na\n\n b\r\ny",
        5: "q\nq",
    }
    expected = [
        (1, passage, 1, 0, ()),
        (2, "", 1, 1, (0,)),
        (3, "a\nb\nc", 4, 1, (2,)),
        (4, "x\n\ny", 5, 2, (1, 3)),
        (5, "q", 2, 1, (1,)),
    ]
    table = pa.table({"doc_id": list(texts), "text": list(texts.values())})
    pq.write_table(table, tmp_path / "documents.parquet")
    result_df = queries.repeated_lines(spark, str(tmp_path))
    assert_rows_equal(result_df, expected)
    assert_matches_sql(result_df, queries_sql.REPEATED_LINES, str(tmp_path))


def test_keeps_only_first_occurrence_of_frequent_boilerplate_line(spark, at_scale):
    # Synthetic test data.
    texts = {doc_id: f"head {doc_id}\nSubscribe\ntail {doc_id}" for doc_id in range(50)}
    expected = [(0, texts[0], 3, 0, ())]
    expected += [
        (doc_id, f"head {doc_id}\ntail {doc_id}", 3, 1, (1,)) for doc_id in range(1, 50)
    ]
    assert_rows_equal(
        remove_repeated_lines(create_dirty_corpus_df(spark, texts)), expected
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_matches_brute_force_for_common_lines_in_varied_contexts(
    spark, at_scale, width
):
    rng = random.Random(width)
    lines = ["menu", "menu ", "home", "é", "more", "", "\t"]
    texts = build_corpus(
        *("\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(40))
    )
    result_df = remove_repeated_lines(create_corpus_df(spark, texts), width)
    assert_rows_equal(result_df, remove_duplicate_lines(texts, width))


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force_for_very_long_document(spark, width):
    long_text = "\n".join(f"line {i % 70_000}" for i in range(100_000))
    texts = {1: long_text, 2: "line 5\nline 6\nline 7\nown"}
    result_df = remove_repeated_lines(create_corpus_df(spark, texts), width)
    assert_rows_equal(result_df, remove_duplicate_lines(texts, width))
