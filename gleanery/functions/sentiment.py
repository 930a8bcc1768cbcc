"""Emotion polarity and voting strategies that combine four lexicon scores into one label."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LEXICONS = ("emotion", "hashtag", "polarity", "affect")
SCORE_COLUMNS = tuple(f"{lexicon}_score" for lexicon in LEXICONS)

# The eight basic emotions, and the word list labels that give a term negative polarity.
EMOTIONS = (
    "anger",
    "anticipation",
    "disgust",
    "fear",
    "joy",
    "sadness",
    "surprise",
    "trust",
)
NEGATIVE_EMOTIONS = ("anger", "disgust", "fear", "negative", "sadness")

Vote = Callable[[Mapping[str, Column]], Column]


def signed_score(emotion: Column, score: Column) -> Column:
    """Return ``-abs(score)`` for negative emotions, otherwise the unchanged score."""
    return F.when(emotion.isin(*NEGATIVE_EMOTIONS), -F.abs(score)).otherwise(score)


def lexicon_columns(suffix: str = "score") -> dict[str, Column]:
    """Map each lexicon to its ``<lexicon>_<suffix>`` column, as input to the voting functions."""
    return {lexicon: F.col(f"{lexicon}_{suffix}") for lexicon in LEXICONS}


def majority_vote(scores: Mapping[str, Column]) -> Column:
    """Return -1.0, 0.0 or 1.0 by majority vote over the signs of the lexicon scores."""
    return F.signum(sum(F.signum(score) for score in scores.values()))


def hashtag_vote(scores: Mapping[str, Column]) -> Column:
    """Return -1.0, 0.0 or 1.0, where a negative result requires a negative hashtag score.

    Each lexicon with a positive score votes positive. The others vote negative if the hashtag
    score is negative, and otherwise abstain.
    """
    positive_votes = sum((score > 0).cast("int") for score in scores.values())
    negative_votes = (len(scores) - positive_votes) * (scores["hashtag"] < 0).cast(
        "int"
    )
    return F.signum(positive_votes - negative_votes)


VOTES: dict[str, Vote] = {"majority": majority_vote, "hashtag": hashtag_vote}
