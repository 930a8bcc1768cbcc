"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gleanery.functions.posts import TRACKED_PHRASES
from gleanery.functions.sentiment import LEXICONS, VOTES
from gleanery.functions.text import FEELING_PREFIX, build_prefix_pattern
from gleanery.jobs import baskets, deliveries, matrix, recommender, sentiment, text
from gleanery.operators.crawl import FREQUENCY_THRESHOLD
from gleanery.operators.mining import MIN_SUPPORT
from gleanery.operators.pruning import (
    BASKET_THRESHOLDS,
    RECOMMENDER_THRESHOLDS,
    Thresholds,
)
from gleanery.operators.recommend import LEAST_SIMILAR, MOST_SIMILAR
from gleanery.operators.rules import MIN_CONFIDENCE, MIN_INTEREST
from gleanery.operators.tagging import LineTagger, RuleTagger
from gleanery.plans import QUERY_GROUPS
from gleanery.session import build_session
from gleanery.sources import lines, posts, ratings
from gleanery.sources.sinks import write_table
from gleanery.streaming.crawl import PhraseCounts
from gleanery.streaming.increments import DEFAULT_INTERVAL
from gleanery.streaming.pairs import PairSupport
from gleanery.streaming.posts import BatchMetrics, PostArchive, TrendingTerms
from gleanery.streaming.ratings import ItemRatingTotals, StreamingRecommendations
from gleanery.streaming.sentiment import SentimentWindows

Args = argparse.Namespace
Argument = tuple[str, dict]

_PARSER = argparse.ArgumentParser(
    prog="gleanery", description="Run a mining job on Spark."
)
_COMMANDS = _PARSER.add_subparsers(required=True, metavar="command")


def _register_command(name: str, *arguments: str | Argument) -> Callable:
    """Register the decorated function as a subcommand, using its docstring as the help text."""

    def decorator(handler: Callable[[SparkSession, Args], None]) -> Callable:
        parser = _COMMANDS.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            flag, kwargs = (argument, {}) if isinstance(argument, str) else argument
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=handler)
        return handler

    return decorator


def _option(flag: str, default: str | float, **kwargs) -> Argument:
    help_text = "by default %(default)s"
    return flag, {
        "type": type(default),
        "default": default,
        "help": help_text,
        **kwargs,
    }


def _flag(flag: str, help_text: str) -> Argument:
    return flag, {"action": "store_true", "help": help_text}


def _pruning_options(defaults: Thresholds) -> list[Argument]:
    return [
        _option("--item-rows", defaults.item_rows),
        _option("--user-rows", defaults.user_rows),
    ]


_SINGLE_FILE_ARG = _flag("--single-file", "write one file; for small results")
_WORD_LIST_ARGS = [
    (f"--{name}", {"metavar": "FILE", "help": "a raw word list"}) for name in LEXICONS
]
_LEXICON_ARG = (
    "--lexicon",
    {"required": True, "help": "the output of the lexicon command"},
)
_STOP_WORDS_ARG = (
    "--stop-words",
    {"required": True, "help": "a file of comma-separated words"},
)
_PHRASES_ARG = (
    "--phrases",
    {"nargs": "+", "default": TRACKED_PHRASES, "help": "the topic to follow"},
)
_TOPIC_ARGS = [_PHRASES_ARG, _option("--vote", "majority", choices=VOTES)]
_POST_FORMAT_ARG = _option("--format", "json")
_STREAM_ARGS = [
    "source",
    "output",
    _option("--interval", DEFAULT_INTERVAL),
    _flag("--once", "take in what has arrived, then end"),
]


def _get_word_list_paths(args: Args) -> dict[str, str]:
    return {name: path for name in LEXICONS if (path := getattr(args, name))}


def _get_trigger_interval(args: Args) -> str | None:
    return None if args.once else args.interval


@_register_command(
    "rules",
    "input",
    "output",
    _flag("--count-repeats", "let repeated rows multiply support"),
    *_pruning_options(BASKET_THRESHOLDS),
    _option("--min-support", MIN_SUPPORT),
    _option("--min-confidence", MIN_CONFIDENCE),
    _option("--min-interest", MIN_INTEREST),
    _SINGLE_FILE_ARG,
)
def _rules(spark: SparkSession, args: Args) -> None:
    """Mine association rules with three-item antecedents from rating files."""
    thresholds = Thresholds(args.item_rows, args.user_rows)
    options = args.min_support, args.min_confidence, args.min_interest, args.single_file
    baskets.mine_rules(
        spark, args.input, args.output, args.count_repeats, thresholds, *options
    )


@_register_command(
    "predict",
    "input",
    "output",
    ("--target", {"help": "the item; by default the most rated"}),
    _flag("--least-similar", "predict from the 51 least similar items"),
    *_pruning_options(RECOMMENDER_THRESHOLDS),
    _SINGLE_FILE_ARG,
)
def _predict(spark: SparkSession, args: Args) -> None:
    """Write each active user's observed or predicted rating for a target item."""
    neighborhood = LEAST_SIMILAR if args.least_similar else MOST_SIMILAR
    options = neighborhood, Thresholds(args.item_rows, args.user_rows), args.single_file
    recommender.predict_item(spark, args.input, args.target, args.output, *options)


@_register_command("neighbors", "input", "output")
def _neighbors(spark: SparkSession, args: Args) -> None:
    """Build the item-to-item model from rating files."""
    recommender.build_neighbors(ratings.read_ratings(spark, args.input), args.output)


@_register_command("load-ratings", "input", "output")
def _load_ratings(spark: SparkSession, args: Args) -> None:
    """Load new rating files into a typed table and quarantine invalid lines."""
    deliveries.load_rating_files(spark, args.input, args.output)


@_register_command("merge-ratings", "input", "output")
def _merge_ratings(spark: SparkSession, args: Args) -> None:
    """Upsert rating files into a table of the latest rating per user and item."""
    incoming_lines = lines.read_numbered_lines(spark, args.input)
    deliveries.CurrentRatings(spark, args.output).merge_delivery(incoming_lines)


_REFRESH_BUILDERS = {
    "itemsets": baskets.itemset_table,
    "neighbors": recommender.neighbor_model,
}


@_register_command(
    "refresh",
    ("model", {"choices": _REFRESH_BUILDERS}),
    "ratings",
    "deliveries",
    "output",
)
def _refresh(spark: SparkSession, args: Args) -> None:
    """Refresh stored frequent itemsets or item neighbors with new rating files."""
    incoming_lines = lines.read_numbered_lines(spark, args.deliveries)
    table = _REFRESH_BUILDERS[args.model](spark, args.output)
    table.refresh(ratings.read_ratings(spark, args.ratings), incoming_lines)


@_register_command("lexicon", "output", *_WORD_LIST_ARGS)
def _lexicon(spark: SparkSession, args: Args) -> None:
    """Compile raw word lists into one table of scores per term."""
    sentiment.compile_lexicon(spark, _get_word_list_paths(args), args.output)


@_register_command(
    "backfill",
    "input",
    "output",
    _LEXICON_ARG,
    _STOP_WORDS_ARG,
    *_TOPIC_ARGS,
    _POST_FORMAT_ARG,
    (
        "--days",
        {
            "nargs": "+",
            "type": date.fromisoformat,
            "default": (),
            "metavar": "YYYY-MM-DD",
        },
    ),
)
def _backfill(spark: SparkSession, args: Args) -> None:
    """Backfill sentiment scores for archived posts on a topic, partitioned by day."""
    archive = posts.read_posts(spark, args.input, args.format)
    vocabulary = posts.read_vocabulary(spark, args.lexicon, args.stop_words)
    sentiment.backfill(
        archive, vocabulary, args.output, args.days, args.phrases, VOTES[args.vote]
    )


@_register_command(
    "phrases",
    "manifest",
    "output",
    _option("--prefix", "", help="put before each path"),
    ("--files", {"type": int, "help": "read only the first entries"}),
    _option("--lead-in", FEELING_PREFIX),
    _option("--above", FREQUENCY_THRESHOLD),
    _SINGLE_FILE_ARG,
)
def _phrases(spark: SparkSession, args: Args) -> None:
    """Count the words that follow a prefix phrase in web crawl files."""
    options = build_prefix_pattern(args.lead_in), args.above, args.single_file
    text.count_phrases(
        spark, args.manifest, args.prefix, args.files, args.output, *options
    )


@_register_command("words", "input", "output", _option("--format", "text"))
def _words(spark: SparkSession, args: Args) -> None:
    """Count every word and write the counts in key order."""
    text.count_words(spark, args.input, args.output, args.format)


@_register_command("train-tagger", "input", "output")
def _train_tagger(spark: SparkSession, args: Args) -> None:
    """Train a part-of-speech tagger on a Parquet table of tagged sentences."""
    text.train_tagger(spark.read.parquet(args.input), args.output)


_TAGGER_LOADERS = {
    "model": text.load_tagger,
    "rules": lambda spark, path: RuleTagger(spark.read.parquet(path)),
    "python": lambda spark, name: LineTagger(pkgutil.resolve_name(name)),
}


@_register_command(
    "tag",
    "input",
    "output",
    ("kind", {"choices": _TAGGER_LOADERS}),
    (
        "tagger",
        {
            "help": "a trained model, a table of rules, or a module:function that loads one"
        },
    ),
    _SINGLE_FILE_ARG,
)
def _tag(spark: SparkSession, args: Args) -> None:
    """Tag every line of a corpus and count identical tagged lines."""
    tagger = _TAGGER_LOADERS[args.kind](spark, args.tagger)
    text.count_tagged_lines(spark, args.input, tagger, args.output, args.single_file)


@_register_command("coordinates", "input", "output", _option("--format", "parquet"))
def _coordinates(spark: SparkSession, args: Args) -> None:
    """Export dense matrix rows as text in sparse coordinate (COO) format."""
    matrix.export_coordinates(spark, args.input, args.output, args.format)


@_register_command(
    "stream-topic",
    *_STREAM_ARGS,
    *_WORD_LIST_ARGS,
    _STOP_WORDS_ARG,
    *_TOPIC_ARGS,
    _POST_FORMAT_ARG,
)
def _stream_topic(spark: SparkSession, args: Args) -> None:
    """Score the sentiment of incoming posts on a topic and maintain a history."""
    input_paths = args.source, _get_word_list_paths(args), args.stop_words
    options = args.phrases, VOTES[args.vote], _get_trigger_interval(args), args.format
    sentiment.start_topic_stream(
        spark, *input_paths, args.output, *options
    ).awaitTermination()


@_register_command(
    "stream-mood",
    *_STREAM_ARGS,
    _LEXICON_ARG,
    _STOP_WORDS_ARG,
    *_TOPIC_ARGS,
    _POST_FORMAT_ARG,
)
def _stream_mood(spark: SparkSession, args: Args) -> None:
    """Aggregate a topic's sentiment over sliding windows as posts arrive."""
    stream = posts.read_post_stream(spark, args.source, args.format)
    vocabulary = posts.read_vocabulary(spark, args.lexicon, args.stop_words)
    job = SentimentWindows(spark, args.output, _get_trigger_interval(args))
    job.start(stream, vocabulary, args.phrases, VOTES[args.vote]).awaitTermination()


@_register_command("stream-trends", *_STREAM_ARGS, _STOP_WORDS_ARG, _POST_FORMAT_ARG)
def _stream_trends(spark: SparkSession, args: Args) -> None:
    """Update the most frequent terms per hour as posts arrive."""
    stream = posts.read_post_stream(spark, args.source, args.format)
    job = TrendingTerms(spark, args.output, _get_trigger_interval(args))
    job.start(stream, posts.read_stop_words(spark, args.stop_words)).awaitTermination()


@_register_command("stream-metrics", *_STREAM_ARGS, _PHRASES_ARG, _POST_FORMAT_ARG)
def _stream_metrics(spark: SparkSession, args: Args) -> None:
    """Count the records received in each ten-second batch."""
    stream = posts.read_post_stream(spark, args.source, args.format)
    job = BatchMetrics(spark, args.output, _get_trigger_interval(args))
    job.start(stream, args.phrases).awaitTermination()


@_register_command("stream-archive", *_STREAM_ARGS, _POST_FORMAT_ARG)
def _stream_archive(spark: SparkSession, args: Args) -> None:
    """Maintain a deduplicated archive of posts."""
    stream = posts.read_post_stream(spark, args.source, args.format)
    PostArchive(spark, args.output, _get_trigger_interval(args)).start(
        stream
    ).awaitTermination()


@_register_command(
    "stream-phrases", *_STREAM_ARGS, _option("--lead-in", FEELING_PREFIX)
)
def _stream_phrases(spark: SparkSession, args: Args) -> None:
    """Update phrase counts as crawl files arrive."""
    job = PhraseCounts(
        spark,
        args.output,
        _get_trigger_interval(args),
        build_prefix_pattern(args.lead_in),
    )
    job.start(lines.read_line_stream(spark, args.source)).awaitTermination()


@_register_command("stream-ratings", *_STREAM_ARGS)
def _stream_ratings(spark: SparkSession, args: Args) -> None:
    """Update each item's rater count and mean rating as rating files arrive."""
    job = ItemRatingTotals(spark, args.output, _get_trigger_interval(args))
    job.start(lines.read_line_stream(spark, args.source)).awaitTermination()


@_register_command(
    "stream-recommendations",
    *_STREAM_ARGS,
    ("--model", {"required": True, "help": "the output of the neighbors command"}),
    (
        "--ratings",
        {"required": True, "help": "the rating files from before the stream"},
    ),
)
def _stream_recommendations(spark: SparkSession, args: Args) -> None:
    """Update users' recommendations as their ratings arrive."""
    model = spark.read.parquet(args.model)
    base_ratings = ratings.read_ratings(spark, args.ratings)
    job = StreamingRecommendations(spark, args.output, _get_trigger_interval(args))
    job.start(
        lines.read_line_stream(spark, args.source), model, base_ratings
    ).awaitTermination()


@_register_command("stream-pairs", *_STREAM_ARGS, _option("--min-support", MIN_SUPPORT))
def _stream_pairs(spark: SparkSession, args: Args) -> None:
    """Update frequent item pairs as rating files arrive."""
    job = PairSupport(spark, args.output, _get_trigger_interval(args), args.min_support)
    job.start(ratings.read_rating_stream(spark, args.source)).awaitTermination()


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries defined in ``gleanery.plans``, keyed by ``group.function``."""
    queries = {}
    for group in QUERY_GROUPS:
        module = pkgutil.resolve_name(f"gleanery.plans.{group}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            is_public = query.__module__ == module.__name__ and not name.startswith("_")
            if is_public and list(inspect.signature(query).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries[f"{group}.{name}"] = query
    return queries


@_register_command(
    "query",
    (
        "name",
        {
            "choices": get_builtin_queries(),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
    ),
    "tables",
    "output",
)
def _query(spark: SparkSession, args: Args) -> None:
    """Run a built-in query on a directory of tables and write the result as Parquet."""
    write_table(get_builtin_queries()[args.name](spark, args.tables), args.output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv``, creating a Spark session if none is provided."""
    args = _PARSER.parse_args(argv)
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger(__package__).setLevel(logging.INFO)
        spark = build_session()
    args.run(spark, args)
