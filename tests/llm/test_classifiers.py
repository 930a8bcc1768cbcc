"""Tests for the quality and language classifiers on unseen texts."""

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import quality
from gleanery.llm.language import (
    drop_unknown_languages,
    fit_language_model,
    identify_languages,
)
from gleanery.llm.quality import fit_quality, score_quality
from gleanery.llm.term_vectors import tf_idf, normalize_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_corpus_df,
    generate_text,
    create_dirty_corpus_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def make_document_text(doc_id: int) -> str:
    """Return clean text for an odd ID and deliberately corrupted text for an even ID."""
    text = generate_text(80, doc_id)
    corrupted = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        (text[:9] + " ") * 40,
    ]
    return text if doc_id % 2 else corrupted[doc_id % 3]


@pytest.fixture(scope="module")
def quality_model(spark):
    docs_df = create_dirty_corpus_df(
        spark,
        {**{doc_id: make_document_text(doc_id) for doc_id in range(200)}, 200: None},
    )
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(201)),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality(
        docs_df, spark.createDataFrame(labels, "doc_id int, label int"), 150
    )


def test_predicts_quality_of_unseen_texts(spark, quality_model):
    texts = {
        **{doc_id: make_document_text(doc_id) for doc_id in range(300, 360)},
        361: generate_text(120_000, 0),
    }
    result_df = score_quality(create_corpus_df(spark, texts), quality_model).select(
        "doc_id", "predicted"
    )
    assert len(quality_model.examples) <= 150
    assert_rows_equal(result_df, [(doc_id, doc_id % 2) for doc_id in texts])


def test_score_is_weighted_mean_of_nearest_neighbor_labels(quality_model):
    texts = pa.array(
        [
            f"{make_document_text(doc_id)[:150]} {make_document_text(doc_id + 1)}"
            for doc_id in range(400, 420)
        ]
    )
    term_counts = quality._count_terms(texts)
    expected = []
    for vector in normalize_rows(
        tf_idf(term_counts, quality_model.idf) @ quality_model.axes
    ):
        neighbors = sorted(zip(quality_model.examples @ vector, quality_model.labels))[
            -40:
        ]
        similarities, labels = zip(*neighbors)
        expected.append(np.average(labels, weights=similarities))
    assert quality_model.scores(texts, 40) == pytest.approx(expected, abs=1e-4)
    assert any(0.1 < score < 0.9 for score in expected)


def test_score_includes_all_tied_neighbors(spark):
    docs_df = create_corpus_df(spark, dict.fromkeys(range(4), "same text"))
    labels_df = spark.createDataFrame(
        [(0, 1), (1, 0), (2, 0), (3, 0)], "doc_id int, label int"
    )
    result_df = score_quality(
        docs_df.where("doc_id = 0"), fit_quality(docs_df, labels_df), neighbors=1
    )
    assert_rows_equal(result_df, [(0, 0.25, 0)])


def test_edge_cases_are_scored_and_empty_text_gets_mean_label(spark, quality_model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, ""), (None, "")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    actual = collect_rows(score_quality(docs_df, quality_model))
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score, _ in actual)
    empty_text_scores = {score for doc_id, score, _ in actual if doc_id in (0, 1, None)}
    assert empty_text_scores == {quality_model.labels.mean()}


def test_score_defaults_to_half_without_labels(spark):
    docs_df = create_corpus_df(spark, {1: "text"})
    model = fit_quality(docs_df, spark.createDataFrame([], "doc_id int, label int"))
    assert_rows_equal(score_quality(docs_df, model), [(1, 0.5, 1)])


@pytest.fixture(scope="module")
def language_model(spark):
    languages = ["aa"] * 9 + ["bb", "cc"]
    rows = [
        (
            doc_id,
            generate_text(60, doc_id, languages[doc_id % 11]),
            languages[doc_id % 11],
        )
        for doc_id in range(220)
    ]
    rows += [rows[0], (None, "ka lo", "dd"), (900, None, "ee")]
    rows += [(901, "123", "ff"), (902, "q", None)]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    return fit_language_model(docs_df, examples_per_language=30, max_examples=50)


def test_learns_minority_languages_despite_class_imbalance(language_model):
    languages, centroid_counts = np.unique(language_model.languages, return_counts=True)
    assert languages.tolist() == ["aa", "bb", "cc"] and min(centroid_counts) > 1


def test_short_and_long_unseen_texts_are_identified_and_accepted(spark, language_model):
    cases = [
        (lang, num_words) for lang in SYLLABLES for num_words in (2, 10, 500, 60_000)
    ]
    texts = {
        doc_id: generate_text(num_words, 500 + doc_id, lang).title()
        for doc_id, (lang, num_words) in enumerate(cases)
    }
    result_df = identify_languages(create_corpus_df(spark, texts), language_model)
    assert result_df.where("score NOT BETWEEN 0 AND 1").isEmpty()
    assert_rows_equal(
        result_df.drop("score"),
        [(doc_id, case[0], False) for doc_id, case in enumerate(cases)],
    )


def test_texts_without_letters_are_undetermined(spark, language_model):
    rows = [(1, None), (2, ""), (3, "12 + 3 ?"), (3, "\N{GRINNING FACE}"), (None, " ")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    expected = [(doc_id, "und", 0.0, True) for doc_id, _ in rows]
    assert_rows_equal(identify_languages(docs_df, language_model), expected)


def test_unknown_language_gets_known_label_but_is_rejected(spark, language_model):
    unknown_texts = {
        2: "καλημέρα σε όλους",
        3: "why fudge jumpy dwarfs by hedgy fjords",
    }
    texts = {1: generate_text(50, 999), **unknown_texts}
    docs_df = create_dirty_corpus_df(spark, texts)
    predictions = collect_rows(
        identify_languages(create_corpus_df(spark, texts), language_model)
    )
    assert all(language in SYLLABLES for _, language, *_ in predictions)
    filtered_df = drop_unknown_languages(docs_df, language_model)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(1,)])


def test_model_without_labels_accepts_any_text_with_letters(spark):
    docs_df = spark.createDataFrame(
        [(1, "text", None), (2, "1", None)], LABELLED_SCHEMA
    )
    result_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert_rows_equal(result_df, [(1, "und", 0.0, False), (2, "und", 0.0, True)])
