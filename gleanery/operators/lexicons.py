"""Parse sentiment lexicons and stop words from raw lines.

The lexicon functions expect the columns ``lexicon``, ``line_no`` and ``line``. Headers and
malformed lines are skipped. Terms are not normalized, so one with an uppercase letter, a space or
a leading ``#`` is kept but can never match a token.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.numbers import parse_decimal
from gleanery.functions.sentiment import LEXICONS, SCORE_COLUMNS, signed_score
from gleanery.operators.balance import prepare_lookup_table, union_all

SCORE_DECIMALS = 9


@dataclass(frozen=True)
class LexiconLayout:
    """The delimiter and zero-based field positions of a lexicon file."""

    separator: str
    term: int
    score: int
    emotion: int | None = None


# File layouts of the four lexicons.
LEXICON_LAYOUTS = {
    "emotion": LexiconLayout("\t", term=0, emotion=1, score=2),
    "hashtag": LexiconLayout("\t", emotion=0, term=1, score=2),
    "polarity": LexiconLayout("\t", term=0, score=1),
    "affect": LexiconLayout(",", term=0, score=3),
}
EMOTION_LEXICONS = tuple(
    name for name, layout in LEXICON_LAYOUTS.items() if layout.emotion is not None
)
_FIELDS = ("term", "emotion", "score")


def stop_words(lines: DataFrame) -> DataFrame:
    """Return each distinct comma-separated ``token`` in ``line``, not trimmed or lowercased."""
    return lines.select(F.explode(F.split("line", ",")).alias("token")).distinct()


def _build_layout_sql(template: str, attribute: str) -> str:
    """Build a SQL CASE expression that fills ``template`` with each layout's ``attribute``."""
    cases = [
        f"WHEN '{lexicon}' THEN {template.format(value)}"
        for lexicon, layout in LEXICON_LAYOUTS.items()
        if (value := getattr(layout, attribute)) is not None
    ]
    return f"CASE lexicon {' '.join(cases)} END"


def parse_lexicon_entries(lines: DataFrame) -> DataFrame:
    """Parse valid lines into ``lexicon``, ``line_no``, ``term``, ``emotion`` and signed ``score``.

    In the emotion lexicon the score is a flag, and only lines where it is 1 are kept. In the
    polarity lexicon every ``#`` is removed from the term.
    """
    # Wrap the split in a generator so the optimizer does not inline it into every later filter.
    split = f"explode(array({_build_layout_sql('split(line, {!r})', 'separator')})) AS fields"
    fields = [
        f"{_build_layout_sql('get(fields, {})', name)} AS {name}" for name in _FIELDS
    ]
    return (
        lines.selectExpr("lexicon", "line_no", split)
        .selectExpr("lexicon", "line_no", *fields)
        .withColumn(
            "term", F.expr("IF(lexicon = 'polarity', replace(term, '#'), term)")
        )
        .withColumn("score", parse_decimal(F.col("score")))
        .where("term <> '' AND IF(lexicon = 'emotion', score = 1, score IS NOT NULL)")
        .withColumn("score", signed_score(F.col("emotion"), F.col("score")))
    )


def _aggregate_term_score(lexicon: str) -> Column:
    """Sum a term's scores for emotion lexicons; otherwise take the score from its last line."""
    if lexicon in EMOTION_LEXICONS:
        score = f"sum(score) FILTER (WHERE lexicon = '{lexicon}')"
    else:
        score = f"max_by(score, line_no) FILTER (WHERE lexicon = '{lexicon}')"
    return F.expr(f"round({score}, {SCORE_DECIMALS}) AS {lexicon}_score")


def build_lexicon(lines: DataFrame, lexicons: tuple[str, ...] = LEXICONS) -> DataFrame:
    """Return one row per ``term`` with a ``<lexicon>_score`` per lexicon, null where absent."""
    entries = parse_lexicon_entries(lines.where(F.col("lexicon").isin(*lexicons)))
    return entries.groupBy("term").agg(*map(_aggregate_term_score, lexicons))


def compute_net_polarity(lines: DataFrame) -> DataFrame:
    """Compute the net ``score``, ``sentiment`` and ``is_mixed`` per emotion lexicon and term."""
    entries = parse_lexicon_entries(
        lines.where(F.col("lexicon").isin(*EMOTION_LEXICONS))
    )
    score = F.round(F.sum("score"), SCORE_DECIMALS)
    return entries.groupBy("lexicon", "term").agg(
        F.count("*").alias("entries"),
        score.alias("score"),
        F.when(score < 0, "negative").otherwise("positive").alias("sentiment"),
        F.expr("min(score) < 0 AND max(score) > 0 AS is_mixed"),
    )


def term_emotions(lines: DataFrame) -> DataFrame:
    """Return the distinct ``term`` and ``emotion`` pairs in the emotion lexicon."""
    return (
        parse_lexicon_entries(lines.where("lexicon = 'emotion'"))
        .select("term", "emotion")
        .distinct()
    )


def build_vocabulary(lexicon: DataFrame, stop_words_df: DataFrame) -> DataFrame:
    """Build the scoring lookup table: each ``token`` with its scores and ``is_stop_word`` flag."""
    sources = [
        lexicon.withColumnRenamed("term", "token"),
        stop_words_df.withColumn("stops", F.lit(True)),
    ]
    scores = [F.max(name).alias(name) for name in SCORE_COLUMNS]
    is_stop_word = (F.count("stops") > 0).alias("is_stop_word")
    return prepare_lookup_table(
        union_all(sources).groupBy("token").agg(is_stop_word, *scores)
    )
