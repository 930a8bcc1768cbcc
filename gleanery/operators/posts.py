"""Filter, deduplicate and tokenize post deliveries, and compute lexicon scores and votes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.numbers import round_float
from gleanery.functions.posts import (
    LANGUAGE,
    matches_post_filter,
    is_word,
    tokenize_post,
)
from gleanery.functions.sentiment import (
    SCORE_COLUMNS,
    Vote,
    lexicon_columns,
    majority_vote,
)
from gleanery.operators.balance import lookup_join
from gleanery.operators.lexicons import SCORE_DECIMALS
from gleanery.operators.ordering import top_n_per_group


def filter_posts(
    deliveries: DataFrame, phrases: Sequence[str] | None = None, lang: str = LANGUAGE
) -> DataFrame:
    """Keep deliveries of original posts in ``lang`` that mention one of ``phrases``, if given."""
    return deliveries.where(matches_post_filter(phrases, lang))


def get_earliest_deliveries(
    deliveries: DataFrame, phrases: Sequence[str] | None = None, lang: str = LANGUAGE
) -> DataFrame:
    """Return each post's earliest delivery, with null ``text`` if ``filter_posts`` would drop it.

    A non-matching delivery still suppresses later duplicates, but its text need not be shuffled.
    """
    masked = deliveries.withColumn(
        "text", F.when(matches_post_filter(phrases, lang), F.col("text"))
    )
    return top_n_per_group(masked, ["post_id"], ["received_at"], 1).drop("rank")


def deduplicate_posts(
    deliveries: DataFrame, phrases: Sequence[str] | None = None, lang: str = LANGUAGE
) -> DataFrame:
    """Return each post's earliest delivery, provided it passes ``filter_posts``."""
    return get_earliest_deliveries(deliveries, phrases, lang).where("text IS NOT NULL")


def extract_valid_tokens(
    texts: DataFrame, stop_words: DataFrame, once: bool = False
) -> DataFrame:
    """Explode ``text`` into one row per scorable ``token``, with the other columns and ``piece``.

    ``piece`` is the token's index before filtering, so it is increasing but not consecutive.

    Args:
        stop_words: the stop word table, passed through ``prepare_lookup_table``.
        once: deduplicate tokens within each text.
    """
    token_array = (
        F.array_distinct(tokenize_post("text")) if once else tokenize_post("text")
    )
    tokens = texts.select("*", F.posexplode(token_array).alias("piece", "token"))
    return lookup_join(
        tokens.drop("text").where(is_word(F.col("token"))),
        stop_words,
        "token",
        "left_anti",
    )


def add_token_positions(tokens: DataFrame) -> DataFrame:
    """Return ``post_id``, ``token`` and its 1-based ``position`` among the post's valid tokens."""
    position = F.row_number().over(Window.partitionBy("post_id").orderBy("piece"))
    return tokens.select("post_id", position.alias("position"), "token")


def score_texts(
    texts: DataFrame,
    vocabulary: DataFrame,
    key_cols: Sequence[str],
    vote: Vote = majority_vote,
) -> DataFrame:
    """Add ``token_count``, the four lexicon scores and their ``vote`` to each row with a ``text``.

    Args:
        vocabulary: the result of ``build_vocabulary``.
        key_cols: columns that identify a row. Input already partitioned by them is not shuffled.
    """
    # Keep passthrough values on the first token's row only, so a long text is not copied per token.
    passthrough_cols = [name for name in texts.columns if name not in key_cols]
    tokens = texts.select(
        "*", F.posexplode_outer(tokenize_post("text")).alias("piece", "token")
    )
    tokens = tokens.select(
        *key_cols,
        *[
            F.expr(f"IF(piece = 0, `{name}`, NULL)").alias(name)
            for name in passthrough_cols
        ],
        F.when(is_word(F.col("token")), F.col("token")).alias("token"),
    )
    stop_word_filter = "FILTER (WHERE is_stop_word IS NOT TRUE)"
    totals = {
        name: F.expr(f"coalesce(sum({name}) {stop_word_filter}, 0D)")
        for name in SCORE_COLUMNS
    }
    aggregates = [
        *[
            F.expr(f"any_value(`{name}`, true) AS `{name}`")
            for name in passthrough_cols
        ],
        F.expr(f"int(count(token) {stop_word_filter}) AS token_count"),
        *[
            round_float(total, SCORE_DECIMALS).alias(name)
            for name, total in totals.items()
        ],
    ]
    scored = (
        lookup_join(tokens, vocabulary, "token", "left")
        .groupBy(*key_cols)
        .agg(*aggregates)
    )
    return scored.withColumn("vote", vote(lexicon_columns()))
