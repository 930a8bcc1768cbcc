"""Extract phrases from web crawl lines with columns ``path``, ``line_no`` and ``line``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import (
    FEELING_PATTERN,
    extract_phrases,
    build_prefix_pattern,
    extract_uri_host,
)
from gleanery.operators.balance import lookup_join
from gleanery.operators.ordering import add_global_row_number, running_max
from gleanery.sources.scratch import store, materialize_with_metrics

FREQUENCY_THRESHOLD = 30

# The first line of a WARC record, and the prefix of its target URI header.
RECORD_START = "WARC/1.0"
TARGET_URI_HEADER = "WARC-Target-URI: "


def select_manifest_paths(
    manifest: DataFrame, limit: int | None = None, prefix: str = ""
) -> DataFrame:
    """Return ``position``, ``path`` and ``uri`` for the first ``limit`` entries by ``line_no``.

    All entries are returned if ``limit`` is None.
    """
    entries = add_global_row_number(
        manifest.select("line_no", "path"), ["line_no"], "position", start=1
    )
    if limit is not None:
        entries = entries.where(F.col("position") <= limit)
    return entries.select(
        "position", "path", F.concat(F.lit(prefix), "path").alias("uri")
    )


def add_file_stats(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_count`` and ``char_count`` to each entry from ``select_manifest_paths``."""
    file_stats = lines.groupBy("path").agg(
        F.count("*").alias("line_count"), F.sum(F.length("line")).alias("char_count")
    )
    return entries.join(file_stats, "path", "left").fillna(
        0, ["line_count", "char_count"]
    )


def extract_phrase_matches(
    lines: DataFrame, pattern: str = FEELING_PATTERN
) -> DataFrame:
    """Return one row per match, replacing ``line`` with the captured ``term``."""
    return lines.withColumn("term", F.explode(extract_phrases("line", pattern))).drop(
        "line"
    )


def count_phrase_matches(lines: DataFrame, pattern: str = FEELING_PATTERN) -> DataFrame:
    """Count matches per ``term`` as ``n``, weighting lines by ``copies`` if that column exists."""
    weight = F.col("copies") if "copies" in lines.columns else F.lit(1)
    return (
        extract_phrase_matches(lines, pattern)
        .groupBy("term")
        .agg(F.sum(weight).alias("n"))
    )


def filter_counts(counts: DataFrame, threshold: int = FREQUENCY_THRESHOLD) -> DataFrame:
    """Return the rows whose ``n`` is strictly greater than ``threshold``."""
    return counts.where(F.col("n") > threshold)


def count_phrases_by_prefix(
    lines: DataFrame, prefixes: Sequence[str], threshold: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Compute ``n``, ``share`` and ``is_frequent`` per ``lead_in`` and ``term`` in one scan."""
    prefixes = list(dict.fromkeys(prefixes))
    matches = F.array(
        *[extract_phrases("line", build_prefix_pattern(prefix)) for prefix in prefixes]
    )
    counts, metrics = materialize_with_metrics(
        lines.select(F.posexplode(matches).alias("which", "terms"))
        .select("which", F.explode("terms").alias("term"))
        .groupBy("which", "term")
        .agg(F.count("*").alias("n")),
        **{
            f"n{i}": F.expr(f"sum(IF(which = {i}, n, 0))") for i in range(len(prefixes))
        },
    )
    prefix_totals = F.lit([metrics[f"n{i}"] or 0 for i in range(len(prefixes))])
    return counts.select(
        F.get(F.lit(prefixes), "which").alias("lead_in"),
        "term",
        "n",
        (F.col("n") / F.get(prefix_totals, "which")).alias("share"),
        (F.col("n") > threshold).alias("is_frequent"),
    )


def count_phrases_by_host(
    lines: DataFrame, pattern: str = FEELING_PATTERN
) -> DataFrame:
    """Count body matches (``n``) and matching pages (``page_count``) per ``host`` and ``term``.

    A record's header ends at its first empty line, and its first target URI determines the host.
    Only lines that mark record structure or contain a match are shuffled, without their text.
    """
    line, line_no = F.col("line"), F.col("line_no")
    markers = lines.select(
        "path",
        "line_no",
        F.when(line == RECORD_START, line_no).alias("record"),
        F.when(line == "", line_no).alias("gap"),
        F.when(line.startswith(TARGET_URI_HEADER), extract_uri_host(line)).alias(
            "host"
        ),
        extract_phrases(line, pattern).alias("terms"),
    ).where("coalesce(record, gap) IS NOT NULL OR host IS NOT NULL OR size(terms) > 0")
    record_lines = running_max(markers, "path", "line_no", ["record", "gap"]).where(
        "record IS NOT NULL"
    )
    in_body = F.expr("coalesce(gap > record, false)")

    hosts = (
        record_lines.where(~in_body & F.col("host").isNotNull())
        .groupBy("path", "record")
        .agg(F.min_by("host", "line_no").alias("host"))
        .where("host <> ''")
    )
    page_terms = (
        record_lines.where(in_body)
        .select("path", "record", F.explode("terms").alias("term"))
        .groupBy("path", "record", "term")
        .agg(F.count("*").alias("n"))
    )
    return (
        lookup_join(store(page_terms), store(hosts), ["path", "record"])
        .groupBy("host", "term")
        .agg(F.sum("n").alias("n"), F.count("*").alias("page_count"))
    )


def classify_phrase_emotions(counts: DataFrame, emotions: DataFrame) -> DataFrame:
    """Aggregate term counts by emotion (or ``unknown``) after stripping surrounding punctuation.

    Args:
        counts: the result of ``count_phrase_matches``.
        emotions: the result of ``term_emotions``, passed through ``prepare_lookup_table``.

    Returns:
        One row per ``emotion``, with its match count ``n``, distinct ``word_count`` and
        ``top_word``.
    """
    stripped_term = F.regexp_extract("term", "[a-z](?:.*[a-z])?", 0).alias("term")
    word_counts = counts.groupBy(stripped_term).agg(F.sum("n").alias("n"))
    return (
        lookup_join(word_counts, emotions, "term", "left")
        .groupBy(F.coalesce("emotion", F.lit("unknown")).alias("emotion"))
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("word_count"),
            F.expr("min_by(term, struct(-n, term)) AS top_word"),
        )
    )
