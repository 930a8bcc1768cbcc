"""Benchmark contamination detection in a training corpus, using winnowed word fingerprints.

Both sides use the same winnowing, so every shared window contains a shared fingerprint. The corpus
is scanned once and its texts are never shuffled: a bitmap filter of benchmark fingerprints keeps
only the few candidate matches, each with its context words. Candidates are joined to the benchmark
index, and each match is extended in both directions by comparing the actual words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import lists, map_blocks, slice_bytes
from gleanery.llm.corpus import (
    common_prefix_length,
    deduplicate_by_id,
    cast_id_to_long,
    utf8_bytes,
    exclude_by_ids,
)
from gleanery.llm.fingerprints import Picks, winnow
from gleanery.llm.ragged import lengths_to_offsets, concat_ranges
from gleanery.llm.shipping import broadcast_model
from gleanery.llm.words import Spans, split_words
from gleanery.operators.balance import lookup_join
from gleanery.sources.scratch import store, materialize_with_metrics

WINDOW_WORDS = 10
# Number of 64-bit filter cells per fingerprint, capped at 32 MiB in total. Beyond the cap, a larger
# benchmark only sends more false positives to the join.
FILTER_CELLS_PER_FINGERPRINT = 64
MAX_FILTER_CELLS = 1 << 22

# A site is one occurrence of a fingerprint for windows of ``width`` words: its position, the words
# starting there, and the preceding words in reverse order. Both lists extend far enough to cover
# any window that contains the fingerprint.
_SITES = (
    "sites array<struct<"
    "width: int, fingerprint: bigint, place: int, onward: array<binary>, backward: array<binary>>>"
)


def _choose_ngram_size(width: int) -> int:
    """Choose an n-gram size large enough to be rare, yet small enough that winnowing keeps few."""
    return max(min(width, 4), width * 3 // 5)


def _select_fingerprints(words: Spans, width: int) -> Picks:
    return winnow(words.hashes, words.bounds, _choose_ngram_size(width), width)


def _build_fingerprint_sites(
    words: Spans, selected_by_width: dict[int, Picks]
) -> pa.ListArray:
    """Build each text's list of sites from the fingerprints selected for each window width."""
    counts = [len(selected.place) for selected in selected_by_width.values()]
    widths = np.repeat(list(selected_by_width), counts)
    max_lookback = widths - np.repeat(
        [_choose_ngram_size(width) for width in selected_by_width], counts
    )
    selected = Picks(*np.concatenate(list(selected_by_width.values()), axis=1))

    def build_word_lists(positions: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        word_bytes = slice_bytes(
            words.data, words.starts[positions], words.ends[positions]
        )
        return lists(word_bytes, lengths_to_offsets(lengths))

    right_lengths = np.minimum(widths, words.bounds[selected.text + 1] - selected.place)
    left_lengths = np.minimum(
        max_lookback, selected.place - words.bounds[selected.text]
    )
    right_context = build_word_lists(
        concat_ranges(selected.place, right_lengths), right_lengths
    )
    left_context = build_word_lists(
        -concat_ranges(1 - selected.place, left_lengths), left_lengths
    )
    sites = pa.StructArray.from_arrays(
        [
            widths,
            selected.fingerprint,
            selected.place - words.bounds[selected.text],
            right_context,
            left_context,
        ],
        names=["width", "fingerprint", "place", "onward", "backward"],
    )
    sites_per_text = np.bincount(selected.text, minlength=len(words.bounds) - 1)
    return lists(
        sites.take(np.argsort(selected.text, kind="stable")),
        lengths_to_offsets(sites_per_text),
    )


def _fingerprint_benchmark_items(window: int, block: pa.RecordBatch) -> list:
    words, _ = split_words(block["text"])
    widths = np.clip(np.diff(words.bounds), 1, window)
    selected_by_width = {}
    for width in np.unique(widths).tolist():
        selected = _select_fingerprints(words, width)
        selected_by_width[width] = selected.where(widths[selected.text] == width)
    return [block["item_id"], _build_fingerprint_sites(words, selected_by_width)]


class _FingerprintFilter:
    """Bitmap filter that keeps corpus sites whose fingerprints may occur in the benchmark."""

    def __init__(self, index: DataFrame, site_count: int, widths: list[int]):
        num_cells = min(site_count * FILTER_CELLS_PER_FINGERPRINT + 1, MAX_FILTER_CELLS)
        cell = F.pmod(F.shiftright("fingerprint", 6), F.lit(num_cells)).alias("cell")
        bits = F.expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits")
        nonzero_cells = index.groupBy(cell).agg(bits).toArrow()
        self.cells = np.zeros(num_cells, np.int64)
        self.cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        self.widths = widths

    def sift(self, block: pa.RecordBatch) -> list:
        """Return each document's id, word count and candidate sites."""
        words, _ = split_words(block["text"])
        selected_by_width = {}
        for width in self.widths:
            selected = _select_fingerprints(words, width)
            cells = self.cells[(selected.fingerprint >> 6) % len(self.cells)]
            selected_by_width[width] = selected.where(
                cells >> (selected.fingerprint & 63) & 1 == 1
            )
        return [
            block["doc_id"],
            np.diff(words.bounds),
            _build_fingerprint_sites(words, selected_by_width),
        ]


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous spans with exclusive ends."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~F.get(positions, i + step).eqNullSafe(pos + step)
        )

    def make_span(first: Column, last: Column) -> Column:
        return F.struct(first.alias("start"), (last + 1).alias("end"))

    return F.zip_with(find_boundaries(-1), find_boundaries(1), make_span)


def _compute_overlaps(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    text = utf8_bytes("text").alias("text")
    items = benchmark.select(F.col("item_id").cast("string"), text)
    item_sites = map_blocks(
        items,
        partial(_fingerprint_benchmark_items, window),
        f"item_id string, {_SITES}",
    )
    index, metrics = materialize_with_metrics(
        item_sites.select("item_id", F.inline("sites"))
        .groupBy("width", "fingerprint", F.struct("onward", "backward").alias("item"))
        .agg(F.collect_set("item_id").alias("item_ids")),
        sites=F.count("*"),
        widths=F.collect_set("width"),
    )
    fingerprint_filter = _FingerprintFilter(
        index, metrics["sites"], list(metrics["widths"]) or [window]
    )
    filter_broadcast = broadcast_model(docs.sparkSession, fingerprint_filter)
    doc_sites = store(
        map_blocks(
            docs.select(cast_id_to_long(), text),
            lambda block: filter_broadcast.value.sift(block),
            f"doc_id bigint, n_words bigint, {_SITES}",
        )
    )

    candidates = lookup_join(
        doc_sites.select("doc_id", F.inline("sites")), index, ["width", "fingerprint"]
    )
    matches = candidates.withColumns(
        {
            "start": F.col("place")
            - common_prefix_length(F.col("backward"), F.col("item.backward")),
            "end": F.col("place")
            + common_prefix_length(F.col("onward"), F.col("item.onward")),
        }
    ).where("end - start >= width")

    def collect_union(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    matches_by_doc = matches.groupBy("doc_id").agg(
        collect_union(F.sequence("start", F.col("end") - 1)).alias("places"),
        collect_union("item_ids").alias("item_ids"),
    )
    coalesced_columns = {
        name: F.coalesce(name, F.array()) for name in ("places", "item_ids")
    }
    return (
        doc_sites.select("doc_id", "n_words")
        .join(matches_by_doc, "doc_id", "left")
        .withColumns(coalesced_columns)
        .select(
            "doc_id",
            "n_words",
            F.size("places").cast("bigint").alias("n_hit"),
            _positions_to_spans(F.col("places")).alias("spans"),
            "item_ids",
        )
    )


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Words
    are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased. Null
    and empty texts have no words. Items with a null id still match but are omitted from
    ``item_ids``, and duplicate item ids are listed once. Null and duplicate ``doc_id`` values are
    handled by ``deduplicate_by_id``.

    Args:
        benchmark: a DataFrame of any size with ``item_id`` and ``text`` columns.

    Returns:
        One row per document with ``doc_id``, ``n_words``, the matched word count ``n_hit``, the
        maximal matched ``spans`` as word offsets with exclusive ends, and the matching ``item_ids``
        as sorted strings.
    """
    return _compute_overlaps(deduplicate_by_id(docs), benchmark, window)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents with any match in ``find_benchmark_overlaps``, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_by_ids(
        docs, _compute_overlaps(docs, benchmark, window).where("n_hit > 0")
    )
