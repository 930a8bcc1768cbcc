"""Tests for sequence packing, checked against the reference tokenizer and exhaustive search."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm import token_ids
from gleanery.llm.bin_packing import extract_dominant_sets, plan_sequences
from gleanery.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from gleanery.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from tests.llm.brute_force import min_sequence_count
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    build_corpus,
    generate_text,
    create_dirty_corpus_df,
)
from tests.support import assert_rows_equal, collect_rows

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(3, 20), max_size=8))
def test_extracting_dominant_sets_preserves_optimal_sequence_count(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=25)
    dominant_sets = extract_dominant_sets(counts)
    remaining = np.repeat(np.arange(25), counts).tolist()
    extracted = [
        length
        for members, copies in dominant_sets
        for length in [*members.elements()] * copies
    ]
    assert sorted(extracted + remaining) == sorted(lengths)
    total = sum(copies for _, copies in dominant_sets) + min_sequence_count(
        remaining, 24
    )
    assert total == min_sequence_count(lengths, 24)


def test_extracts_dominant_singles_pairs_and_triples():
    counts = np.bincount(
        [99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3], minlength=101
    )
    assert extract_dominant_sets(counts) == [(Counter([99]), 1), (Counter([94, 6]), 1)]
    counts = np.bincount([52, 25, 22] * 1000, minlength=101)
    assert extract_dominant_sets(counts) == [(Counter([52, 25, 22]), 1000)]


@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_naive_best_fit_decreasing(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=31)
    dominant_loads = [
        sum(members.elements())
        for members, n in extract_dominant_sets(counts)
        for _ in range(n)
    ]
    loads = []
    for length in np.repeat(np.arange(31), counts)[::-1]:
        best_fit_load = max((load for load in loads if load + length <= 30), default=0)
        loads = [
            *(Counter(loads) - Counter([best_fit_load])).elements(),
            best_fit_load + length,
        ]

    planned_loads = Counter()
    assigned_counts = Counter()
    for slots in sorted(
        plan_sequences(Counter(lengths), 30), key=lambda slots: slots.offset
    ):
        assigned_counts[slots.length] += slots.each * slots.sequences
        for sequence_id in range(
            slots.first_sequence, slots.first_sequence + slots.sequences
        ):
            assert planned_loads[sequence_id] == slots.offset
            planned_loads[sequence_id] += slots.each * slots.length
    assert assigned_counts == Counter(lengths) and sorted(planned_loads) == list(
        range(len(planned_loads))
    )
    assert sorted(planned_loads.values()) == sorted(dominant_loads + loads)


def test_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(1, 10**10 // length) for length in range(1, 4097)
    }
    assert len(plan_sequences(histogram, 4096)) < 20 * 4096


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_as_word_cache_fills(monkeypatch, name):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", 400)
    encoder = token_ids.Encoder(get_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a \N{COMBINING TILDE}b\x1c\x85c   's"
    ]
    for seed in range(4):
        texts = [
            generate_text(100, seed, language).title() for language in SYLLABLES
        ] + edge_cases
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_documents_round_trip_through_packed_sequences(spark, at_scale):
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    texts = build_corpus(
        *(generate_text(seed % 40, seed) for seed in range(90)),
        "a " * 63,
        generate_text(30_000, 1),
    )
    packed_df = pack_pieces(
        tokenize_pieces(create_dirty_corpus_df(spark, texts), tokenizer_path, 64), 64
    )
    sequences = {
        sequence_id: ids
        for sequence_id, ids, _, _ in collect_rows(assemble_sequences(packed_df))
    }

    reconstructed = {doc_id: [] for doc_id in texts}
    for doc_id, piece, start, length, ids, sequence_id, offset in sorted(
        collect_rows(packed_df)
    ):
        assert start == len(reconstructed[doc_id]) == piece * 64
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == ids
        reconstructed[doc_id] += np.frombuffer(ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert reconstructed == {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in texts.items()
    }
    sequence_lengths = [len(ids) // 4 for ids in sequences.values()]
    assert max(sequence_lengths) == 64 and sum(sequence_lengths) == sum(
        map(len, reconstructed.values())
    )


def test_packs_equal_length_pieces_in_key_order_and_preserves_columns(spark):
    rows = [(doc_id, 0, 5, "own", "old") for doc_id in (3, 1, 2)]
    pieces_df = spark.createDataFrame(
        rows, f"{PIECE_SCHEMA}, number string, offset string"
    )
    result_df = pack_pieces(pieces_df, 10).select(
        "doc_id", "number", "sequence_id", "offset"
    )
    assert_rows_equal(result_df, [(1, "own", 0, 0), (2, "own", 0, 5), (3, "own", 1, 0)])


@pytest.mark.parametrize("row", [(1, 0, 11), (1, 0, None), (None, 0, 1)])
def test_invalid_piece_raises_value_error(spark, row):
    with pytest.raises(ValueError, match="1 pieces lack"):
        pack_pieces(spark.createDataFrame([row], PIECE_SCHEMA), 10)
