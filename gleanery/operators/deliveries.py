"""Parsing delivered rating lines, and deciding between versions of a rating."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.functions.numbers import parse_decimal, parse_unix_seconds
from gleanery.operators import ordering
from gleanery.operators.balance import union_all
from gleanery.operators.pruning import filter_finite_ratings
from gleanery.sources.scratch import store

STATUS_ACCEPTED = "ok"
REJECTION_REASONS = ("field_count", "no_id", "no_rating")
RATING_KEY = ("user_id", "item_id")
# What a version of a rating holds beside its key.
VERSION_SCHEMA = "rated_at timestamp, file_name string, line_no bigint, rating double, was_stored boolean"

# A field is wrapped in quotes as a whole, or else runs to the next comma.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),"
# Later columns break the ties of earlier ones, and null is lowest.
_PRECEDENCE_COLUMNS = ("rated_at", "file_name", "line_no", "rating")


def _parse_field(position: int) -> Column:
    raw = F.get("fields", position)
    inside = F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))
    is_quoted = raw.startswith('"') & raw.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    return F.when(raw.isin("", '""'), None).when(is_quoted, inside).otherwise(raw)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating``, ``ts`` and a ``status`` to each non-blank ``line``.

    The status is the first that applies of ``field_count``, ``no_id`` and ``no_rating``, or else
    ``ok``. Whatever can be read is filled in regardless.
    """
    line = F.col("line")
    with_quotes = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    fields = F.when(line.contains('"'), with_quotes).otherwise(F.split(line, ","))
    status = f"""CASE WHEN size(fields) <> 4 THEN 'field_count'
                      WHEN user_id IS NULL OR item_id IS NULL THEN 'no_id'
                      WHEN rating IS NULL THEN 'no_rating'
                      ELSE '{STATUS_ACCEPTED}' END"""
    return (
        lines.where(F.trim(line) != "")
        # As a generator, the split is not copied into every later filter on a field.
        .withColumn("fields", F.explode(F.array(fields)))
        .withColumns(
            {
                name: _parse_field(at)
                for at, name in enumerate([*RATING_KEY, "rating", "ts"])
            }
        )
        .withColumn("rating", parse_decimal(F.col("rating")))
        .withColumn("status", F.expr(status))
        .drop("fields")
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """The usable ratings among parsed lines, with the ``file_name`` and ``line_no`` of each."""
    usable = parsed.where(F.col("status") == STATUS_ACCEPTED)
    return usable.select("file_name", "line_no", *RATING_KEY, "rating", "ts")


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """The parsed lines that cannot be used, with their raw ``line`` and their ``status``."""
    return parsed.where(F.col("status") != STATUS_ACCEPTED)


def _with_previous_rating(accepted: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the ``previous`` rating of each line's user and item: delivered last, or else stored.

    The lines are compared in stretches of a file, and each stretch takes over the last rating of
    the one before, so that a flood of lines for one pair does not pass through one task.
    """
    lines = accepted.withColumn(
        "stretch", F.floor(F.col("line_no") / ordering.STRETCH_LENGTH)
    )
    stretch = [*RATING_KEY, "file_name", "stretch"]
    lasts = lines.groupBy(*stretch).agg(F.max_by("rating", "line_no").alias("rating"))
    stored = get_latest_versions(stored_to_versions(ratings)).select(
        *RATING_KEY, "rating"
    )
    # A stored rating has no file, and nulls sort first.
    before = F.lag("rating").over(
        Window.partitionBy(*RATING_KEY).orderBy("file_name", "stretch")
    )
    carried = union_all([lasts, stored]).select(*stretch, before.alias("carried"))
    above = F.lag("rating").over(Window.partitionBy(*stretch).orderBy("line_no"))
    return lines.join(carried, stretch).withColumn(
        "previous", F.coalesce(above, "carried")
    )


def summarize_file_quality(lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per file, even a blank one, its lines by status, to judge a delivery before it is merged.

    Of the ``accepted`` lines, ``undated`` have no readable time. ``revisions`` change the previous
    rating of their user and item, and ``resends`` repeat it. That rating is the one delivered last
    before the line, by file name and line number, or else the newest in ``ratings``.
    """
    parsed = store(parse_rating_lines(lines).drop("line"))
    is_accepted = F.col("status") == STATUS_ACCEPTED
    accepted = _with_previous_rating(parsed.where(is_accepted), ratings)
    kinds = {
        "line_count": F.isnotnull("status"),
        **{fault: F.col("status") == fault for fault in REJECTION_REASONS},
        "accepted": is_accepted,
        "undated": is_accepted & parse_unix_seconds(F.col("ts")).isNull(),
        "revisions": F.col("rating") != F.col("previous"),
        "resends": F.col("rating") == F.col("previous"),
    }
    marked = union_all(
        [accepted, get_rejected_lines(parsed), lines.select("file_name").distinct()]
    )
    counts = [F.count_if(kind).alias(name) for name, kind in kinds.items()]
    return marked.groupBy("file_name").agg(*counts)


def _to_versions(rows: DataFrame, was_stored: bool) -> DataFrame:
    rated_at = F.timestamp_seconds(parse_unix_seconds(F.col("ts")))
    stamped = rows.withColumns({"rated_at": rated_at, "was_stored": F.lit(was_stored)})
    return stamped.select(*RATING_KEY, *_PRECEDENCE_COLUMNS, "was_stored")


def stored_to_versions(ratings: DataFrame) -> DataFrame:
    """The rows of a ratings table that have both ids and a finite rating, as versions."""
    usable = filter_finite_ratings(ratings).dropna(subset=list(RATING_KEY))
    origin = usable.selectExpr(
        "*", "string(NULL) AS file_name", "bigint(NULL) AS line_no"
    )
    return _to_versions(origin, was_stored=True)


def incoming_to_versions(accepted: DataFrame) -> DataFrame:
    """The result of ``accepted_lines`` as versions."""
    return _to_versions(accepted, was_stored=False)


def get_latest_versions(versions: DataFrame, *flags: str) -> DataFrame:
    """One version per user and item. Applying this again, or in parts, gives the same rows.

    The latest time wins, with an unreadable one oldest. Then a delivery beats the stored rating,
    a later file or line an earlier one, and a higher rating a lower. ``was_stored`` remembers
    whether any version came from the stored table, and each further column in ``flags`` whether
    it was true of any version.
    """
    flags = ("was_stored", *flags)
    remembered = [F.max(flag).alias(flag) for flag in flags]
    return (
        versions.groupBy(*RATING_KEY)
        .agg(F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("best"), *remembered)
        .select(*RATING_KEY, "best.*", *flags)
    )


def classify_merge_outcomes(newest: DataFrame) -> DataFrame:
    """Each winning rating with its ``outcome``: ``inserted``, ``updated`` or ``kept``."""
    outcome = "IF(NOT was_stored, 'inserted', IF(file_name IS NULL, 'kept', 'updated'))"
    return newest.selectExpr(*RATING_KEY, "rating", "rated_at", f"{outcome} AS outcome")
