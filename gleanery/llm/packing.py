"""Pack documents into fixed-capacity training sequences, splitting only oversized documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import map_blocks
from gleanery.llm.bin_packing import SlotAllocation, plan_sequences
from gleanery.llm.corpus import deduplicate_by_id, cast_id_to_long, sanitize_text
from gleanery.llm.ragged import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from gleanery.llm.shipping import broadcast_model
from gleanery.llm.token_ids import Encoder
from gleanery.operators.balance import lookup_join
from gleanery.operators.ordering import add_global_row_number
from gleanery.sources.scratch import store, materialize_with_metrics

SEQUENCE_CAPACITY = 4096
# Token id appended to every document.
EOS_TOKEN_ID = 1
# Each distinct word is looked up once per batch, so larger batches trade memory for fewer lookups.
BLOCK_BYTES = 1 << 20

_ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append EOS, and split into pieces of at most ``capacity`` tokens.

    Null or empty text yields one piece containing only ``eos_token_id``. Null and duplicate ids are
    handled by ``deduplicate_by_id``.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file on the submitting machine.

    Returns:
        One row per piece with ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in
        the document), ``length``, and ``ids`` (token ids encoded as little-endian uint32).
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer_path))

    def tokenize_and_split(batch: pa.RecordBatch) -> list:
        token_ids, offsets = broadcast_encoder.value.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id).astype(
            _ID_TYPE, copy=False
        )
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
        piece_indices = concat_ranges(np.zeros_like(doc_lengths), piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[row_indices] - piece_indices * capacity, capacity
        )
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(piece_lengths) * _ID_TYPE.itemsize),
            pa.py_buffer(token_ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.large_binary(), len(row_indices), buffers)
        return [
            batch["doc_id"].take(row_indices),
            piece_indices,
            piece_indices * capacity,
            piece_lengths,
            binary_ids,
        ]

    return map_blocks(
        deduplicate_by_id(docs).select(cast_id_to_long(), sanitize_text()),
        tokenize_and_split,
        _PIECES_SCHEMA,
        BLOCK_BYTES,
    )


def _assign_slots(numbered_pieces: DataFrame, plan: list[SlotAllocation]) -> DataFrame:
    """Assign each piece to the slot in the plan that matches its row ``number``."""
    columns = np.array(plan, np.int64).reshape(-1, len(SlotAllocation._fields)).T
    broadcast_plan = broadcast_model(
        numbered_pieces.sparkSession, SlotAllocation(*columns)
    )

    def assign_batch(batch: pa.RecordBatch) -> list:
        allocations = broadcast_plan.value
        row_numbers = batch["number"].to_numpy()
        first_slots = lengths_to_offsets(allocations.sequences * allocations.each)
        plan_index = np.searchsorted(first_slots, row_numbers, "right") - 1
        sequence_index, slot_index = np.divmod(
            row_numbers - first_slots[plan_index], allocations.each[plan_index]
        )
        offset = (
            allocations.offset[plan_index] + slot_index * allocations.length[plan_index]
        )
        return [
            batch["doc_id"],
            batch["piece"],
            allocations.first_sequence[plan_index] + sequence_index,
            offset,
        ]

    return map_blocks(
        numbered_pieces,
        assign_batch,
        "doc_id bigint, piece int, sequence_id bigint, offset bigint",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Bin-pack pieces into sequences using dominance reduction and the best-fit heuristic.

    Packing is global, but only the length histogram is collected to the driver. The plan has a few
    rows per possible length. Pieces of equal length are assigned to slots in key order, so the
    result does not depend on partitioning.

    Args:
        pieces: Rows keyed by ``doc_id`` and ``piece``, with a ``length`` from 1 to ``capacity``.
            A null key or an invalid length raises ``ValueError``.

    Returns:
        The pieces with their ``sequence_id`` and ``offset`` within the sequence, both starting at 0
        with no gaps. Existing columns with those names are replaced.
    """
    key_columns = ["doc_id", "piece"]
    is_valid = (
        F.col("length").between(1, capacity)
        & F.isnotnull("doc_id")
        & F.isnotnull("piece")
    )
    pieces, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"), unfit=F.count("*") - F.count_if(is_valid)
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces lack a key or a length from 1 to {capacity}"
        )
    plan = plan_sequences(dict(pieces.groupBy("length").count().collect()), capacity)
    numbered_pieces = add_global_row_number(
        pieces.select(*key_columns, "length"), ["length", *key_columns], "number"
    )
    return lookup_join(pieces, store(_assign_slots(numbered_pieces, plan)), key_columns)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
