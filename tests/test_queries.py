"""Tests that every built-in query expressible in SQL matches its reference SQL."""

import importlib
import re
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from gleanery.cli import get_builtin_queries
from tests.support import assert_matches_sql, data_folder

QUERIES = get_builtin_queries()

# Approximate queries and trained models are covered by test_estimates.py and test_models.py.
WITHOUT_SQL = {
    "ratings.estimated_item_raters",
    "recommender.factor_predictions",
    "recommender.factor_recommendations",
    "sentiment.learned_review_polarity",
    "sentiment.learned_vote_weights",
    "tagging.held_out_tags",
    "tagging.learned_tagged_line_counts",
    "text.frequent_crawl_words",
}
WITH_SQL = sorted(QUERIES.keys() - WITHOUT_SQL)


def get_reference_sql(name: str) -> str:
    group, query = name.split(".")
    return getattr(
        importlib.import_module(f"gleanery.plans.{group}_sql"), query.upper()
    )


def test_catalog_documents_every_query():
    catalog = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert set(re.findall(r"^\| `([\w.]+)`", catalog, re.MULTILINE)) == QUERIES.keys()


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_folder) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    folders = {"sample": data_folder("sf0.001"), "odd": odd_folder}

    def compare(name: str, dataset: str) -> int:
        folder = folders[dataset]
        return assert_matches_sql(
            QUERIES[name](spark, folder), get_reference_sql(name), folder
        )

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(compare, *case) for case in cases}


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    assert comparisons[name, tables].result() > 0


@pytest.mark.parametrize(
    "name",
    [
        "baskets.rule_recommendations",
        "ratings.pruning_funnel",
        "recommender.multi_target_predictions",
        "recommender.recommender_holdout_error",
        "recommender.user_top_recommendations",
        "sentiment.post_lexicon_scores",
        "text.feelings_by_host",
    ],
)
def test_large_input_code_paths_match_reference_sql(spark, odd_folder, at_scale, name):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), get_reference_sql(name), odd_folder
    )
