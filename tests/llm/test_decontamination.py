"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import random

from gleanery.llm import decontamination
from gleanery.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from tests.llm.brute_force import find_overlaps
from tests.llm.corpora import (
    create_corpus_df,
    build_corpus,
    generate_text,
    create_dirty_corpus_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ITEM_SCHEMA = "item_id bigint, text string"


def test_finds_overlaps_and_drops_contaminated_documents(spark):
    items = [
        (9, "a b c d e f g h i j k"),
        (10, "Short one"),
        (None, "no id"),
        (3, None),
        (4, "?"),
    ]
    texts = {
        1: "x A, b c-d e_f g h\ni J x short ONE",
        2: "a b c d e f g h i x k shortone",
        3: "no id",
        4: None,
    }
    benchmark_df = with_conflicting_columns(
        spark.createDataFrame([*items, items[1]], ITEM_SCHEMA)
    )
    expected = [
        (1, 14, 12, ((1, 11), (12, 14)), ("10", "9")),
        (2, 12, 0, (), ()),
        (3, 2, 2, ((0, 2),), ()),
        (4, 0, 0, (), ()),
    ]
    docs_df = create_dirty_corpus_df(spark, texts)
    assert_rows_equal(find_benchmark_overlaps(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(
        clean_df.select("doc_id", "n_words"), [(2, "n_words"), (4, "n_words")]
    )


def test_matches_brute_force_for_varied_item_lengths_and_small_vocabulary(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 2)
    rng = random.Random(3)

    def make_random_text(num_words: int) -> str:
        return " ".join(rng.choices(["é", "É", "b"], [5, 1, 5], k=num_words))

    items = [
        (item_id, make_random_text(num_words))
        for item_id, num_words in enumerate([*range(5, 14), 30, 60])
    ]
    items += [(20, "x"), (21, "É É"), (22, "É b É"), (23, "É é é É"), (24, "b " * 25)]
    texts = build_corpus(
        *(make_random_text(rng.randrange(90)) for _ in range(60)), "b " * 40
    )
    result_df = find_benchmark_overlaps(
        create_corpus_df(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert_rows_equal(result_df, find_overlaps(texts, items, 10))


def test_finds_overlap_at_end_of_very_long_text(spark):
    items = [(1, generate_text(40, 1, "bb"))]
    texts = build_corpus(
        f"{generate_text(120_000, 2)} {' '.join(items[0][1].split()[7:17])}"
    )
    result_df = find_benchmark_overlaps(
        create_corpus_df(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert_rows_equal(result_df, find_overlaps(texts, items, 10))


def test_empty_benchmark_yields_no_overlaps(spark):
    result_df = find_benchmark_overlaps(
        create_corpus_df(spark, {1: "two words"}),
        spark.createDataFrame([], ITEM_SCHEMA),
    )
    assert_rows_equal(result_df, [(1, 2, 0, (), ())])
