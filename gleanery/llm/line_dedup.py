"""Remove runs of lines that occur earlier in the corpus, using only Spark SQL.

Each sliding window of lines uses its minimum line hash as a fingerprint, so identical windows
select the same line. Every occurrence of a fingerprint is joined to the earliest one, and the match
is extended in both directions. A frequent line appears in many contexts, so a window not covered by
the extension may still duplicate another. A group-by finds those duplicates without a self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.corpus import common_prefix_length, deduplicate_by_id
from gleanery.operators.balance import lookup_join, salted_join
from gleanery.sources.scratch import store

# With a window size of 1 every line is a fingerprint, so repeats of any length are found.
MIN_LINES = 1
# Characters trimmed from both ends of a line before comparison.
PADDING = " \t\r"


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's non-blank ``lines`` as structs of ``hash`` and line ``number``."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(PADDING))
        return F.struct(F.xxhash64(trimmed).alias("hash"), line_number.alias("number"))

    lines = F.transform(F.split("text", "\n"), hash_line)
    non_blank_lines = F.filter(lines, lambda line: line.hash != F.xxhash64(F.lit("")))
    return docs.select("doc_id", non_blank_lines.alias("lines"))


def _min_hash_index(window: Column) -> Column:
    """Return the zero-based index of the first minimum hash in a window."""
    return (F.array_position(window, F.array_min(window)) - 1).cast("int")


def _select_line_fingerprints(hashed_docs: DataFrame, window_size: int) -> DataFrame:
    """Return each selected line's ``fingerprint``, position (``place``) and context (``around``).

    The context spans ``window_size - 1`` lines on each side, null-padded at document boundaries.
    """
    lines = F.col("lines")
    window_starts = F.sequence(F.lit(0), F.size(lines) - window_size)
    positions = F.transform(
        window_starts,
        lambda i: i + _min_hash_index(F.slice(lines, i + 1, window_size).hash),
    )

    def build_fingerprint(position: Column) -> Column:
        context_positions = F.sequence(
            position - (window_size - 1), position + (window_size - 1)
        )
        context = F.transform(context_positions, lambda i: F.get(lines, i)).alias(
            "around"
        )
        return F.struct(
            F.get(lines, position).hash.alias("fingerprint"),
            position.alias("place"),
            context,
        )

    fingerprints = F.transform(F.array_distinct(positions), build_fingerprint)
    return hashed_docs.where(F.size(lines) >= window_size).select(
        "doc_id", F.inline(fingerprints)
    )


def _extend_matches(fingerprints: DataFrame, window_size: int) -> DataFrame:
    """Count the lines ``back`` and ``ahead`` that match a repeated fingerprint's first occurrence."""
    occurrence = F.struct("doc_id", "place", F.col("around.hash").alias("hashes"))
    fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
        F.min(occurrence).alias("earliest"), F.count("*").alias("row_count")
    )
    repeated = store(fingerprint_stats.where("row_count > 1"))
    contexts = [F.col("around.hash"), F.col("earliest.hashes")]
    return salted_join(fingerprints, repeated, "fingerprint", loads=repeated).select(
        "doc_id",
        "around",
        F.expr("doc_id <> earliest.doc_id OR place <> earliest.place").alias(
            "is_later"
        ),
        common_prefix_length(
            *[F.reverse(F.slice(hashes, 1, window_size - 1)) for hashes in contexts]
        ).alias("back"),
        common_prefix_length(
            *[F.slice(hashes, window_size + 1, window_size - 1) for hashes in contexts]
        ).alias("ahead"),
    )


def _find_repeated_runs(matches: DataFrame, window_size: int) -> DataFrame:
    """Return the line ``numbers`` of runs that also occur earlier. Runs may overlap."""
    back, ahead = F.col("back"), F.col("ahead")
    matched_runs = matches.where(
        F.col("is_later") & (back + 1 + ahead >= window_size)
    ).select(
        "doc_id",
        F.slice("around.number", window_size - back, back + 1 + ahead).alias("numbers"),
    )

    before = F.col("before")
    uncovered_windows = (
        matches.withColumn(
            "before", F.explode(F.sequence(F.lit(0), F.lit(window_size - 1)))
        )
        .where((before > back) | (window_size - 1 - before > ahead))
        .withColumn("window", F.slice("around", window_size - before, window_size))
        .where(
            F.forall("window", F.isnotnull)
            & (_min_hash_index(F.col("window.hash")) == before)
        )
        .selectExpr("window.hash AS hashes", "doc_id", "window.number AS numbers")
    )
    first_occurrence = F.min(F.struct("doc_id", "numbers")).alias("first")
    first_windows = (
        uncovered_windows.groupBy("hashes").agg(first_occurrence).select("first.*")
    )
    return matched_runs.union(
        uncovered_windows.drop("hashes").join(
            first_windows, ["doc_id", "numbers"], "left_anti"
        )
    )


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that has an earlier occurrence.

    The default removes every repeated line; a larger ``min_lines`` keeps shorter runs. An earlier
    occurrence starts in a document with a smaller id, or earlier in the same document, even if the
    two runs overlap. Text is split on line feeds and lines are compared by 64-bit hash. Blank lines
    are kept, and neither count toward a run nor break it. Null text stays null, and null or empty
    text has zero lines. Null and duplicate ids are handled by ``deduplicate_by_id``.

    Returns:
        One row per document with ``doc_id``, the remaining ``text``, the original ``n_lines``,
        ``n_removed``, and ``removed_lines`` (sorted, zero-based line numbers).
    """
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    fingerprints = store(_select_line_fingerprints(store(_hash_lines(docs)), min_lines))
    runs = _find_repeated_runs(
        store(_extend_matches(fingerprints, min_lines)), min_lines
    )
    line_numbers = F.sort_array(F.array_distinct(F.flatten(F.collect_list("numbers"))))
    removals = store(runs.groupBy("doc_id").agg(line_numbers.alias("removed")))

    lines = F.col("lines")
    removed_indices = F.coalesce("removed", F.array())
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: lines[i]), "\n"
    )
    return (
        lookup_join(docs, removals, "doc_id", "left")
        .withColumn("lines", F.split("text", "\n"))
        .select(
            "doc_id",
            F.when(F.isnull("removed"), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.when(F.col("text") != "", F.size(lines)).otherwise(0).alias("n_lines"),
            F.size(removed_indices).alias("n_removed"),
            removed_indices.alias("removed_lines"),
        )
    )
