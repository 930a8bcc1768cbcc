"""Sentiment reports on scored texts: aggregates, influential terms and quality metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.numbers import HOUR_SECONDS, floor_time, utc_date
from gleanery.functions.posts import extract_hashtags, contains_any_phrase
from gleanery.functions.sentiment import LEXICONS, VOTES, lexicon_columns
from gleanery.operators.balance import lookup_join, count_rows_by_key, union_all
from gleanery.operators.ordering import top_n_per_group
from gleanery.operators.posts import score_texts, extract_valid_tokens
from gleanery.operators.summaries import compute_summary_rows
from gleanery.sources.scratch import store, materialize_with_metrics

SIGN_COLUMNS = tuple(f"{lexicon}_sign" for lexicon in LEXICONS)


def aggregate_votes(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's post count, positive, neutral and negative counts, and mean vote."""
    return scored.groupBy(*group_cols).agg(
        F.expr("count(*) AS post_count"),
        F.expr("count_if(vote > 0) AS positive"),
        F.expr("count_if(vote = 0) AS neutral"),
        F.expr("count_if(vote < 0) AS negative"),
        F.expr("avg(vote) AS mean_vote"),
    )


def aggregate_sentiment_by_topic_and_hour(
    scored: DataFrame, topics: Sequence[str]
) -> DataFrame:
    """Aggregate votes by topic and UTC hour. A post counts toward every topic it mentions."""
    topic_matches = [
        F.when(contains_any_phrase("text", [topic]), topic)
        for topic in dict.fromkeys(topics)
    ]
    topic_votes = scored.where("created_at IS NOT NULL").select(
        F.explode(F.array(*topic_matches)).alias("topic"),
        floor_time("created_at", HOUR_SECONDS).alias("hour_start"),
        "vote",
    )
    return aggregate_votes(
        topic_votes.where("topic IS NOT NULL"), "topic", "hour_start"
    )


def detect_sentiment_shifts(
    hourly: DataFrame, hours: int = 24, min_z_score: float = 3.0
) -> DataFrame:
    """Compare each topic's hourly sentiment with its baseline over the preceding ``hours``.

    ``hourly`` is the output of ``aggregate_sentiment_by_topic_and_hour``. ``z_score`` is the change
    in mean vote in standard errors, and ``is_shift`` flags magnitudes of at least ``min_z_score``.
    The variance is computed over both periods combined, plus a prior of one over the smaller post
    count, so the magnitude never exceeds 2 when either period has a single post. Hours with no
    posts in the lookback window are dropped.
    """
    topic_window = Window.partitionBy("topic").orderBy(F.unix_seconds("hour_start"))
    lookback = topic_window.rangeBetween(-hours * HOUR_SECONDS, -1)
    sums = {
        "posts": "post_count",
        "net": "positive - negative",
        "polar": "positive + negative",
    }
    variance = """(polar + positive + negative) / (posts + post_count)
                  - pow((net + positive - negative) / (posts + post_count), 2)
                  + 1 / least(posts, post_count)"""
    std_error = f"sqrt(({variance}) * (1 / post_count + 1 / posts))"
    return (
        hourly.withColumns(
            {name: F.sum(F.expr(sql)).over(lookback) for name, sql in sums.items()}
        )
        .where("posts > 0")
        .withColumn("usual_vote", F.expr("net / posts"))
        .withColumn("z_score", F.expr(f"(mean_vote - usual_vote) / {std_error}"))
        .select(
            "topic", "hour_start", "post_count", "mean_vote", "usual_vote", "z_score"
        )
        .withColumn("is_shift", F.abs("z_score") >= min_z_score)
    )


def assign_grid_cells(posts: DataFrame) -> DataFrame:
    """Keep posts with valid coordinates and add their one-degree ``cell_lat`` and ``cell_lon``."""
    geotagged = posts.where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    cell_exprs = [
        "int(floor(latitude)) AS cell_lat",
        "int(floor(longitude)) AS cell_lon",
    ]
    return geotagged.selectExpr("*", *cell_exprs)


def aggregate_sentiment_by_hashtag(scored: DataFrame) -> DataFrame:
    """Aggregate votes by hashtag. A post counts toward each of its hashtags."""
    return aggregate_votes(
        scored.withColumn("hashtag", F.explode(extract_hashtags("text"))), "hashtag"
    )


def count_sign_patterns(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``row_count`` per group and sign pattern of the four lexicon scores (81 possible)."""
    sign_exprs = [
        f"int(signum({lexicon}_score)) AS {lexicon}_sign" for lexicon in LEXICONS
    ]
    return count_rows_by_key(
        scored.selectExpr(*group_cols, *sign_exprs), *group_cols, *SIGN_COLUMNS
    )


def count_vote_patterns(scored: DataFrame) -> DataFrame:
    """Return the frequency of each sign pattern and its vote under each voting rule."""
    patterns, metrics = materialize_with_metrics(
        count_sign_patterns(scored), total=F.sum("row_count")
    )
    return patterns.select(
        *SIGN_COLUMNS,
        F.col("row_count").alias("post_count"),
        (F.col("row_count") / (metrics["total"] or 1)).alias("share"),
        *[
            vote_fn(lexicon_columns("sign")).alias(f"{rule}_vote")
            for rule, vote_fn in VOTES.items()
        ],
    )


def compute_vote_accuracy(scored: DataFrame) -> DataFrame:
    """Return the count and ``share`` of each vote per voting ``rule`` and true ``label``."""
    vote_cols = [
        vote_fn(lexicon_columns("sign")).alias(rule) for rule, vote_fn in VOTES.items()
    ]
    counts = (
        count_sign_patterns(scored, "label")
        .unpivot(["label", "row_count"], vote_cols, "rule", "vote")
        .groupBy("rule", "label", "vote")
        .agg(F.sum("row_count").alias("line_count"))
    )
    label_total = F.sum("line_count").over(Window.partitionBy("rule", "label"))
    return counts.withColumn("share", F.col("line_count") / label_total)


def compute_lexicon_coverage(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count total terms, used terms, matched tokens and matched posts for each lexicon.

    Args:
        tokens: ``post_id`` and ``token``, as returned by ``extract_valid_tokens``.
        lexicon: the result of ``build_lexicon``.
    """
    lexicon = store(lexicon)
    joined = lookup_join(
        tokens, lexicon.withColumnRenamed("term", "token"), "token", "left"
    )
    match_counts = [F.count(f"{name}_score").alias(name) for name in LEXICONS]
    counts_by_unit = {
        "term": lexicon.groupBy("term").agg(*match_counts),
        "used": joined.groupBy("token").agg(*match_counts),
        "post": joined.groupBy("post_id").agg(
            F.count("*").alias("tokens"), *match_counts
        ),
    }
    counts = union_all(
        [df.withColumn("unit", F.lit(unit)) for unit, df in counts_by_unit.items()]
    )
    coverage_exprs = [
        {
            "lexicon": f"'{name}'",
            "term_count": f"count_if(unit = 'term' AND {name} > 0)",
            "terms_used": f"count_if(unit = 'used' AND {name} > 0)",
            "tokens_matched": f"coalesce(sum({name}) FILTER (WHERE unit = 'post'), 0)",
            "posts_matched": f"count_if(unit = 'post' AND {name} > 0)",
            "token_share": f"sum({name}) FILTER (WHERE unit = 'post') / sum(tokens)",
        }
        for name in LEXICONS
    ]
    return compute_summary_rows(counts, coverage_exprs)


def find_unscored_terms(
    posts: DataFrame, vocabulary: DataFrame, min_posts: int = 5
) -> DataFrame:
    """Return frequent out-of-vocabulary terms with their ``post_count`` and ``mean_vote``."""
    scored = score_texts(posts.select("post_id", "text"), vocabulary, ["post_id"])
    return (
        extract_valid_tokens(
            scored.select("text", "vote"), vocabulary.select("token"), once=True
        )
        .withColumnRenamed("token", "term")
        .groupBy("term")
        .agg(F.count("*").alias("post_count"), F.avg("vote").alias("mean_vote"))
        .where(F.col("post_count") >= min_posts)
    )


def _to_dated_terms(tokens: DataFrame) -> DataFrame:
    dated = tokens.where("created_at IS NOT NULL").withColumn(
        "day", utc_date("created_at")
    )
    return dated.withColumnRenamed("token", "term")


def rank_influential_terms(
    tokens: DataFrame, lexicon: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top terms by absolute score contribution per UTC day and lexicon."""
    counts = (
        _to_dated_terms(tokens)
        .groupBy("day", "term")
        .agg(F.count("*").alias("occurrences"))
    )
    score_cols = [score.alias(name) for name, score in lexicon_columns().items()]
    contributions = (
        lookup_join(counts, lexicon, "term")
        .unpivot(["day", "term", "occurrences"], score_cols, "lexicon", "score")
        .withColumn("contribution", F.expr("round(occurrences * score, 6)"))
        .where("contribution <> 0")
    )
    top = top_n_per_group(
        contributions, ["day", "lexicon"], [F.abs("contribution").desc(), "term"], limit
    )
    return top.select("day", "lexicon", "rank", "term", "occurrences", "contribution")


def aggregate_daily_emotions(tokens: DataFrame, emotions: DataFrame) -> DataFrame:
    """Count matching tokens and the posts that contain them per UTC day and emotion.

    Args:
        emotions: the result of ``term_emotions``, passed through ``prepare_lookup_table``.
    """
    return (
        count_rows_by_key(
            lookup_join(_to_dated_terms(tokens), emotions, "term"),
            "post_id",
            "day",
            "emotion",
        )
        .groupBy("day", "emotion")
        .agg(F.sum("row_count").alias("token_count"), F.count("*").alias("post_count"))
    )
