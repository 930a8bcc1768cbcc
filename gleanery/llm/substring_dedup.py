"""Exact substring deduplication: remove long byte sequences that occur earlier in the corpus.

A window is the substring of the minimum length at a given offset. A suffix index of the whole
corpus would not fit in one task, so it is sharded with all occurrences of a window in one shard:

1. Select an anchor within each window by winnowing; identical windows get identical anchors.
2. Drop anchors that occur only once, as their windows are unique. Assign every other anchor a
   shard key (``home``) that identifies the region around one of its occurrences, so that adjacent
   anchors in a duplicated passage share a key.
3. Shuffle the text segments around those anchors by shard key, then use ``suffix_index`` to find
   the windows that have an earlier occurrence.
4. Handle hot anchors separately to avoid skew. Deduplicate their segments, keeping the first
   occurrence, and repeat these steps on the distinct segments with whole windows as anchors.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    arrow_schema,
    flatten_text_bytes,
    fields,
    get_list_offsets,
    lists,
    map_blocks,
    slice_bytes,
)
from gleanery.llm.corpus import deduplicate_by_id, cast_id_to_long, utf8_bytes
from gleanery.llm.fingerprints import chain, winnow
from gleanery.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    totals,
    find_true_runs,
)
from gleanery.llm.suffix_index import flag_repeated_windows
from gleanery.operators.balance import get_full_parallelism, union_all
from gleanery.sources.scratch import shuffles_released, store, materialize_with_metrics

MIN_LENGTH = 100
# Long texts are split into overlapping chunks of this many windows.
PART_WINDOWS = 1 << 18
# Bytes covered by one shard key, and maximum occurrences per anchor. These bound the shard size.
HOME_BYTES = 2048
HOT_OCCURRENCES = 128
# Average shard size, chosen so that the shard's index fits in the CPU cache.
SHARD_BYTES = 192 << 10
# An anchor with more occurrences than this in a single block is flagged as hot before the shuffle.
CROWDED_OCCURRENCES = 8
ANCHOR_BLOCK_BYTES = 4 << 20

# A document segment starting at byte offset ``origin``.
_STRETCH = "doc_id bigint, origin bigint, bytes binary"
# Window ranges. A window is a duplicate if the votes of the ranges containing it sum to 1.
_VOTES = "doc_id bigint, start bigint, end bigint, vote int"
_ANCHORS = "anchor bigint, doc_id bigint, origin bigint, start int, windows int, crowded boolean"
_RESULT = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def _find_anchors(
    gram: int, length: int, crowded_above: int, block: pa.RecordBatch
) -> list:
    data, offsets = flatten_text_bytes(block["bytes"])
    selected = winnow(data, offsets, gram, length)
    doc_ids, origins = (
        block[name].to_numpy()[selected.text] for name in ("doc_id", "origin")
    )
    starts = selected.first_window - offsets[selected.text]

    # Salt locally hot anchors by position to spread them across tasks. Leave one occurrence
    # unsalted so that the hot flag propagates to occurrences in other blocks.
    _, first_indices, inverse, counts = np.unique_all(selected.fingerprint)
    is_hot = counts[inverse] > crowded_above
    salts = chain(doc_ids.view(np.uint64), (origins + starts).view(np.uint64)) * is_hot
    salts[first_indices] = 0
    anchors = selected.fingerprint ^ salts.view(np.int64)
    return [
        anchors,
        doc_ids,
        origins,
        starts,
        selected.end_window - selected.first_window,
        is_hot,
    ]


def _extract_segments(length: int, block: pa.RecordBatch) -> list:
    data, offsets = flatten_text_bytes(block["bytes"])
    rows = offsets_to_segment_ids(get_list_offsets(block["anchors"]))
    starts, n_windows, shard_keys, is_hot = fields(block["anchors"])

    # Merge contiguous anchors with the same shard key into one segment. Hot anchors stay separate.
    skipped = starts - lengths_to_offsets(n_windows)[:-1]
    run_offsets = find_run_offsets(
        rows, skipped, shard_keys, np.cumsum(is_hot) * is_hot
    )
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    rows, base = rows[first], offsets[rows[first]]
    return [
        block["doc_id"].take(rows),
        block["origin"].to_numpy()[rows] + starts[first],
        slice_bytes(
            data,
            base + starts[first],
            base + starts[last] + n_windows[last] + length - 1,
        ),
        pa.array(shard_keys[first], mask=is_hot[first]),
    ]


def _find_shared_segments(texts: DataFrame, gram: int, length: int) -> DataFrame:
    """Return segments with repeated anchors and their shard key (``home``, null if hot)."""
    find_anchors = partial(_find_anchors, gram, length, CROWDED_OCCURRENCES)
    # Sort for determinism: a retried task must see the same blocks to produce the same salts.
    sorted_texts = texts.sortWithinPartitions("doc_id", "origin")
    anchors = map_blocks(sorted_texts, find_anchors, _ANCHORS, ANCHOR_BLOCK_BYTES)

    by_anchor = Window.partitionBy("anchor")
    occurrences = F.count("*").over(by_anchor)
    is_hot = F.bool_or("crowded").over(by_anchor) | (occurrences > HOT_OCCURRENCES)
    region_key = F.expr(
        f"shiftleft(xxhash64(doc_id), 24) ^ (origin + start) DIV {HOME_BYTES}"
    )
    shared = anchors.withColumns(
        {
            "home": F.min(region_key).over(by_anchor),
            "hot": is_hot,
            "occurrences": occurrences,
        }
    ).where("hot OR occurrences > 1")

    sorted_anchors = F.sort_array(
        F.collect_list(F.struct("start", "windows", "home", "hot"))
    )
    # Materialize to release the anchor shuffle data before the texts are shuffled.
    anchors_by_text = store(
        shared.groupBy("doc_id", "origin").agg(sorted_anchors.alias("anchors"))
    )
    joined = texts.join(anchors_by_text, ["doc_id", "origin"])
    return map_blocks(
        joined, partial(_extract_segments, length), f"{_STRETCH}, home bigint"
    )


def _search_shards(segments: DataFrame, total_bytes: int, length: int) -> DataFrame:
    """Emit a +1 vote for each range of windows that occur earlier in the same shard."""
    schema = arrow_schema(_VOTES)

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("origin", "ascending")])
        data, offsets = flatten_text_bytes(shard["bytes"].combine_chunks())
        starts, ends = find_true_runs(flag_repeated_windows(data, offsets, length))
        rows = np.searchsorted(offsets, starts, "right") - 1
        shifts = shard["origin"].to_numpy()[rows] - offsets[rows]
        votes = [
            shard["doc_id"].take(rows),
            starts + shifts,
            ends + shifts,
            np.ones_like(rows),
        ]
        return pa.table(votes, schema=schema)

    shard_id = F.pmod(F.xxhash64("home"), F.lit(total_bytes // SHARD_BYTES + 1))
    sharded = segments.withColumn("shard", shard_id).drop("home")
    repartitioned = sharded.repartition(get_full_parallelism(sharded), "shard")
    return repartitioned.groupBy("shard").applyInArrow(search_shard, _VOTES)


def _vote_on_all_windows(segments: DataFrame, length: int, vote: int) -> DataFrame:
    end = F.col("origin") + F.length("bytes") - (length - 1)
    return segments.select(
        "doc_id",
        F.col("origin").alias("start"),
        end.alias("end"),
        F.lit(vote).alias("vote"),
    )


def _compute_duplicate_votes(texts: DataFrame, gram: int, length: int) -> DataFrame:
    """Compute votes that identify the windows with an earlier occurrence in ``texts``."""
    segments, metrics = materialize_with_metrics(
        _find_shared_segments(texts, gram, length),
        homed_bytes=F.sum(F.when(F.isnotnull("home"), F.length("bytes"))),
        hot=F.count_if(F.isnull("home")),
    )
    non_hot = segments.where("home IS NOT NULL")
    hot = segments.where("home IS NULL")
    votes = [store(_search_shards(non_hot, metrics["homed_bytes"] or 0, length))]
    if metrics["hot"]:
        first_occurrence = F.min(F.struct("doc_id", "origin")).alias("first")
        distinct = store(
            hot.groupBy("bytes").agg(first_occurrence).select("first.*", "bytes")
        )
        votes += [
            _vote_on_all_windows(hot, length, 1),
            _vote_on_all_windows(distinct, length, -1),
        ]
        # Once anchors span whole windows, distinct hot segments share no windows: stop recursing.
        if gram < length:
            votes.append(_compute_duplicate_votes(distinct, length, length))
    return union_all(votes)


def _remove_spans(length: int, block: pa.RecordBatch) -> list:
    data, offsets = flatten_text_bytes(block["bytes"])
    rows = offsets_to_segment_ids(get_list_offsets(block["votes"]))
    starts, ends, votes = fields(block["votes"])
    deltas = np.zeros(len(data) + 1, np.int8)
    np.add.at(deltas, offsets[rows] + starts, votes)
    np.add.at(deltas, offsets[rows] + ends, -votes)
    starts, ends = find_true_runs(np.cumsum(deltas, dtype=np.int8) > 0)

    # Convert runs of duplicate windows to byte spans, merging overlapping or adjacent spans.
    ends = ends + length - 1
    rows = np.searchsorted(offsets, starts, "right") - 1
    cumulative_gaps = np.cumsum(starts > np.append(0, ends)[:-1])
    run_offsets = find_run_offsets(rows, cumulative_gaps)
    rows = rows[run_offsets[:-1]]
    starts = starts[run_offsets[:-1]]
    ends = ends[run_offsets[1:] - 1]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    output_offsets = lengths_to_offsets(
        np.diff(offsets) - totals(ends - starts, span_offsets)
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], names=["start", "end"]
    )
    output_bytes = slice_bytes(data[keep_mask], output_offsets[:-1], output_offsets[1:])
    return [block["doc_id"], np.diff(offsets), lists(spans, span_offsets), output_bytes]


def _split_into_chunks(length: int) -> Column:
    origins = F.sequence(F.lit(0), F.length("bytes") - length, F.lit(PART_WINDOWS))

    def build_chunk(origin: Column) -> Column:
        content = F.substring("bytes", origin + 1, PART_WINDOWS + length - 1)
        return F.struct(origin.cast("bigint").alias("origin"), content.alias("bytes"))

    return F.inline(F.transform(origins, build_chunk))


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring with an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the
    same document, even if the two overlap. Matches are computed on the original input and never
    cross document boundaries. Nothing is removed from null or empty texts, or from texts shorter
    than ``min_length``. Null and duplicate ids are handled by ``deduplicate_by_id``.

    Returns:
        One row per document with ``doc_id``, its UTF-8 size ``n_bytes``, the maximal removed
        ``spans`` as end-exclusive byte offsets, and the remaining bytes in ``kept``. A span may
        split a multi-byte character; use ``make_valid_utf8`` to convert the result to text.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts = deduplicate_by_id(docs).select(
        cast_id_to_long(), utf8_bytes("text").alias("bytes")
    )
    chunks = texts.where(F.length("bytes") >= min_length).select(
        "doc_id", _split_into_chunks(min_length)
    )
    with shuffles_released(docs.sparkSession):
        votes = _compute_duplicate_votes(chunks, min_length // 2, min_length)
    vote_list = F.collect_list(F.struct("start", "end", "vote")).alias("votes")
    texts_with_votes = texts.join(
        votes.groupBy("doc_id").agg(vote_list), "doc_id", "left"
    )
    return map_blocks(texts_with_votes, partial(_remove_spans, min_length), _RESULT)
