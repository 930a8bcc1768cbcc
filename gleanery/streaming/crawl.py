"""Phrase counts updated incrementally as crawl files arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.text import FEELING_PATTERN
from gleanery.operators.crawl import (
    FREQUENCY_THRESHOLD,
    filter_counts,
    extract_phrase_matches,
)
from gleanery.sources.keyed_table import KeyedTable, by_hash
from gleanery.streaming.increments import (
    StreamJob,
    add_to_totals,
    count_copies,
    flag_new_keys,
)


@dataclass(frozen=True)
class PhraseCounts(StreamJob):
    """Counts the matches (``n``) and distinct files (``file_count``) per captured ``term``."""

    pattern: str = FEELING_PATTERN

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of ``path`` and ``line``.

        The lines of one file may span several micro-batches.
        """
        seen_table = self._table("seen", "path string, term string", bucket=by_hash)

        def process_batch(match_counts: DataFrame, batch_id: int) -> None:
            flagged = flag_new_keys(seen_table, match_counts, batch_id)
            deltas = flagged.selectExpr(
                "term", "copies AS n", "int(is_new) AS file_count"
            )
            add_to_totals(self._counts(), deltas, batch_id)

        matches = extract_phrase_matches(lines.select("path", "line"), self.pattern)
        return self._run(
            matches.select("path", "term"), process_batch, prepare=count_copies
        )

    def table(self, above: int = FREQUENCY_THRESHOLD) -> DataFrame:
        """Return the terms that currently have more than ``above`` matches."""
        return filter_counts(self._counts().read(), above)

    def _counts(self) -> KeyedTable:
        return self._table("counts", "term string", "n bigint, file_count bigint")
