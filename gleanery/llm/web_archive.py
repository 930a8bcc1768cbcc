"""Archive web pages as WARC records, deduplicating identical payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.corpus import deduplicate_by_id, utf8_bytes
from gleanery.llm.warc_source import read_warc, write_warc
from gleanery.operators.balance import lookup_join, salted_join
from gleanery.sources.scratch import store

# Below this size, a revisit record would take more space than the payload it replaces.
MIN_REVISIT_BYTES = 100

_RECORD_ID_TEMPLATE = "<urn:page:%d>"
_PAGE_ID_PATTERN = r"^<urn:page:(-?\d+)>$"
# The WARC standard's profile URI for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
# Percent-encode whitespace in URIs because it would break the header line.
_URI_ESCAPES = {" ": "%20", "\t": "%09", "\r": "%0D", "\n": "%0A"}


def _format_record_id(page_id_col: str) -> Column:
    return F.when(
        F.isnotnull(page_id_col), F.format_string(_RECORD_ID_TEMPLATE, page_id_col)
    )


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, _PAGE_ID_PATTERN, 1).try_cast("bigint")


def _target_uri() -> Column:
    uri = F.nullif("url", F.lit(""))
    for character, escape in _URI_ESCAPES.items():
        uri = F.replace(uri, F.lit(character), F.lit(escape))
    return F.coalesce(uri, F.lit("about:blank"))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate ``page_id`` to its ``original``, the smallest ID with the same payload."""
    eligible_pages = pages.where(F.length("payload") >= min_bytes)
    digests = store(
        eligible_pages.select(
            "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    digest_counts = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("row_count")
    )
    duplicate_digests = store(digest_counts.where("row_count > 1"))
    duplicate_pages = salted_join(
        digests, duplicate_digests, "digest", loads=duplicate_digests
    )
    return duplicate_pages.where("page_id <> original").select("page_id", "original")


def archive_pages(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one WARC record per ``page_id``, with its ``url`` and UTF-8 encoded ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ID is
    written as a response, and the rest as revisits that refer to it. Only digests are shuffled to
    find duplicates. A null ``html`` becomes an empty payload, and a null or empty ``url`` becomes
    ``about:blank``. Null and duplicate IDs are handled by ``deduplicate_by_id``. Empty input
    produces an empty directory.

    Args:
        captured_at: the capture timestamp of the records. Defaults to the current time.
    """
    pages = deduplicate_by_id(pages, "page_id", "html")
    pages = pages.select("page_id", "url", utf8_bytes("html").alias("payload"))
    revisits = store(_find_revisits(pages, min_revisit_bytes))
    is_revisit = F.isnotnull("original")
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    records = lookup_join(pages, revisits, "page_id", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _format_record_id("page_id").alias("record_id"),
        F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        _target_uri().alias("target_uri"),
        F.concat(F.lit("sha256:"), F.sha2("payload", 256)).alias("payload_digest"),
        _format_record_id("original").alias("refers_to"),
        F.when(is_revisit, _REVISIT_PROFILE).alias("profile"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload")).alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records, path)


def restore_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read archived pages, resolving each revisit to the payload of the response it refers to.

    Args:
        payload_exprs: named expressions over ``payload`` to return instead of it. Each is computed
            once per response and reused for its revisits, which avoids joining the payloads.

    Returns:
        ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's ID, for revisits) and
        either ``payload`` or the derived columns, which are null if that response is missing.
    """
    payload_exprs = payload_exprs or {"payload": F.col("payload")}

    def read_records(record_type: str, extra_col: str) -> DataFrame:
        columns = ["record_id", "target_uri", "record_type", extra_col]
        return read_warc(
            spark, path, columns, where=F.col("record_type") == record_type
        ).select(
            _parse_page_id("record_id").alias("page_id"),
            F.col("target_uri").alias("url"),
            "record_type",
            extra_col,
        )

    page_cols = ["page_id", "url", "record_type"]
    responses = store(
        read_records("response", "payload")
        .withColumns(payload_exprs)
        .select(*page_cols, *payload_exprs)
    )
    revisits = store(
        read_records("revisit", "refers_to").withColumn(
            "refers_to", _parse_page_id("refers_to")
        )
    )
    originals = responses.select(F.col("page_id").alias("refers_to"), *payload_exprs)
    resolved = salted_join(revisits, originals, "refers_to", "left")
    restored = responses.unionByName(resolved, allowMissingColumns=True)
    return restored.select(*page_cols, "refers_to", *payload_exprs)
