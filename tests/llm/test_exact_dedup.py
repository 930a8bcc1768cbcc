"""Tests for exact deduplication, including duplicate groups that span range partitions."""

from hashlib import sha256

from pyspark.sql import functions as F

from gleanery.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    create_corpus_df,
    build_corpus,
    generate_text,
    create_dirty_corpus_df,
)
from tests.support import assert_rows_equal, settings

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def expected_groups(texts: dict) -> list[tuple]:
    groups = {}
    for doc_id, text in texts.items():
        content = (text or "").encode().translate(None, b" \t\n\v\f\r")
        groups.setdefault(content, []).append((-len(text or ""), doc_id))
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            sha256(content).hexdigest(),
        )
        for content, group in groups.items()
        for _, doc_id in group
    ]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = {
        5: "a b",
        3: "ab",
        7: "a\vb",
        1: "a\N{NO-BREAK SPACE}b",
        2: None,
        4: "",
        6: "AB",
    }
    result_df = find_exact_duplicates(create_corpus_df(spark, texts)).select(
        "doc_id", "keep_id", "group_size"
    )
    expected = [
        (5, 5, 3),
        (3, 5, 3),
        (7, 5, 3),
        (1, 1, 1),
        (2, 2, 2),
        (4, 2, 2),
        (6, 6, 1),
    ]
    assert_rows_equal(result_df, expected)


def test_merges_groups_across_range_partitions(spark, at_scale):
    prefix = generate_text(40, 0)
    long_text = generate_text(120_000, 1)
    hot_key_texts = [prefix + " " * (i % 7) + "." for i in range(70)]
    shared_prefix_texts = [f"{prefix} {i % 20}" for i in range(60)]
    texts = build_corpus(
        *hot_key_texts,
        *shared_prefix_texts,
        long_text,
        long_text + "\n",
        long_text + "!",
    )
    with settings(spark, NO_COALESCE_CONFIG):
        assert_rows_equal(
            find_exact_duplicates(create_dirty_corpus_df(spark, texts)),
            expected_groups(texts),
        )


def test_drop_duplicates_accepts_custom_normalizer_and_preserves_columns(spark):
    docs_df = create_dirty_corpus_df(spark, {1: "Ab", 2: "aB", 3: "a b"})
    deduped_df = drop_exact_duplicates(docs_df, F.lower)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "kept"),
        [(1, "Ab", "kept"), (3, "a b", "kept")],
    )
