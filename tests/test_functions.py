"""Tests for column expressions against hand-computed values. All sample text is synthetic."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from gleanery.functions import formats, numbers, posts, sentiment, text
from tests.support import collect_rows


def evaluate(spark, expression, inputs, schema="value string") -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value
        for (value,) in collect_rows(
            spark.createDataFrame(rows, schema).select(expression)
        )
    ]


def assert_evaluates_to(spark, expression, cases: dict, schema="value string") -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, schema))) == cases


def test_parse_decimal_accepts_only_finite_decimals(spark):
    cases = {" +0.5 ": 0.5, "-2.5e-1": -0.25, "5.": 5.0, ".5": 0.5}
    cases |= dict.fromkeys(
        ["", "1d", "0x1p1", "NaN", "Infinity", "1e999", "1\n", "\t1", "٣", None]
    )
    assert_evaluates_to(spark, numbers.parse_decimal(F.col("value")), cases)


def test_parse_unix_seconds_accepts_only_one_to_ten_digits(spark):
    cases = {"007": 7, "9999999999": 9_999_999_999}
    cases |= dict.fromkeys(["", "-1", " 1", "1\n", "1.0", "10000000000", None])
    assert_evaluates_to(spark, numbers.parse_unix_seconds(F.col("value")), cases)


def test_round_float_removes_floating_point_error_without_overflow(spark):
    cases = {0.1 + 0.2 - 0.3: 0.0, 0.1 + 0.2: 0.3, 1e305: 1e305}
    assert_evaluates_to(
        spark, numbers.round_float(F.col("value"), 9), cases, "value double"
    )


def test_timestamps_are_floored_in_utc(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC)]
    floored = F.struct(numbers.floor_time("value", 3_600), numbers.utc_date("value"))
    expected = (datetime(1969, 12, 31, 23), date(1969, 12, 31))
    actual = collect_rows(
        spark.createDataFrame(timestamps, "timestamp").select(
            F.inline(F.array(floored))
        )
    )
    assert actual == [expected]


def test_tokenize_words_splits_on_five_delimiters_and_lowercases_unicode(spark):
    cases = {
        "A\tb\r\nc\fd  Bad,": ("a", "b", "c", "d", "bad,"),
        "a\x0bb a b": ("a\x0bb", "a b"),
        "ΟΔΟΣ İ": ("οδος", "i̇"),
        " ": (),
    }
    assert_evaluates_to(spark, text.tokenize_words("value"), cases)


def test_extract_phrases_ignores_word_boundaries_and_keeps_punctuation(spark):
    cases = {
        "Hi feel odd, I FEEL good!": ("odd,", "good!"),
        "i feel i feel x": ("i",),
        "": (),
    }
    assert_evaluates_to(spark, text.extract_phrases("value"), cases)


def test_prefix_pattern_escapes_regex_metacharacters(spark):
    phrases = text.extract_phrases("value", text.build_prefix_pattern("A.(b"))
    assert_evaluates_to(spark, phrases, {"a.(b yes": ("yes",), "ax(b no": ()})


def test_word_filter_excludes_links_mentions_and_hashtags(spark):
    cases = {
        "GOOD  good #win @bob http://x t.co/y day!\tx": ("good", "good", "day!\tx")
    }
    assert_evaluates_to(
        spark, F.filter(posts.tokenize_post("value"), posts.is_word), cases
    )


def test_extract_hashtags_returns_distinct_whole_tokens(spark):
    assert_evaluates_to(
        spark, posts.extract_hashtags("value"), {"#A a#b # #a\n#c #a": ("#a", "#a\n#c")}
    )


def test_post_filter_matches_english_non_retweets_with_tracked_phrases(spark):
    cases = {
        ("at Crystal Palaces", "en"): True,
        ("rt crystal palace", "en"): True,
        ("RTX crystal palace", "en"): False,
        ("crystal  palace", "en"): False,
        ("crystal palace", "EN"): False,
    }
    assert_evaluates_to(
        spark,
        posts.matches_post_filter(posts.TRACKED_PHRASES),
        cases,
        "text string, lang string",
    )


def test_place_label(spark):
    cases = {
        (51.0, -0.001): "51.0 -0.001",
        (0.0001, 0.0): "1.0E-4 0.0",
        (1.0, None): "NONE",
    }
    assert_evaluates_to(
        spark, posts.place_label(), cases, "latitude double, longitude double"
    )


def test_majority_and_hashtag_votes(spark):
    scores = sentiment.lexicon_columns()
    votes = F.array(sentiment.majority_vote(scores), sentiment.hashtag_vote(scores))
    cases = {
        (0, 0, 0, 0): (0.0, 0.0),
        (1, -1, 1, 1): (1.0, 1.0),
        (-1, 0, -1, -1): (-1.0, 0.0),
        (-1, 1, -1, -1): (-1.0, 1.0),
        (9, -1, 0, 0): (0.0, -1.0),
    }
    assert_evaluates_to(
        spark,
        votes,
        cases,
        ", ".join(f"{name} int" for name in sentiment.SCORE_COLUMNS),
    )


def test_formatted_result_is_valid_json(spark):
    cases = {
        (
            'say "hi"\n',
            1.0,
            "NONE",
        ): r'{"Tweet":"say \"hi\"\n","ratings":1.0,"place":"NONE"}'
    }
    assert_evaluates_to(
        spark,
        formats.format_result_json(),
        cases,
        "tweet string, ratings double, place string",
    )
