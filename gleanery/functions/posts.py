"""Filtering, tokenization and location formatting for social media posts."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

TRACKED_PHRASES = ("crystal palace",)
LANGUAGE = "en"
REPOST_PREFIX = "RT"
# Short links, links, mentions and hashtags are excluded from scoring.
NON_WORD_PREFIXES = ("t.", "http", "@", "#")
NO_PLACE = "NONE"


def is_original(lang: str = LANGUAGE) -> Column:
    """Check that the post is in ``lang`` and has no repost prefix; null if unknown."""
    return (F.col("lang") == lang) & ~F.col("text").startswith(REPOST_PREFIX)


def contains_any_phrase(text: Column | str, phrases: Sequence[str]) -> Column:
    """Check whether the text contains any of the phrases, ignoring case."""
    lower_text = F.lower(text)
    return reduce(
        or_, [lower_text.contains(phrase.lower()) for phrase in phrases], F.lit(False)
    )


def matches_post_filter(
    phrases: Sequence[str] | None = None, lang: str = LANGUAGE
) -> Column:
    """Check that the post is original and, if phrases are given, contains one; null if unknown."""
    return (
        is_original(lang)
        if phrases is None
        else is_original(lang) & contains_any_phrase("text", phrases)
    )


def tokenize_post(text: Column | str) -> Column:
    """Lowercase the text and split it on single spaces, keeping empty tokens."""
    return F.split(F.lower(text), " ")


def is_word(piece: Column) -> Column:
    """Check that a token is neither empty nor a link, mention or hashtag."""
    return ~reduce(
        or_, [piece.startswith(prefix) for prefix in NON_WORD_PREFIXES], piece == ""
    )


def extract_hashtags(text: Column | str) -> Column:
    """Extract distinct lowercase hashtags, ignoring a bare ``#``."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit("(?<![^ ])#[^ ]+"), 0)
    )


def place_label(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Return ``"<latitude> <longitude>"``, or ``NO_PLACE`` if either is null."""
    return F.coalesce(F.concat(latitude, F.lit(" "), longitude), F.lit(NO_PLACE))
