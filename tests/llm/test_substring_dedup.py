"""Tests for substring deduplication, checked against a brute-force sliding window."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gleanery.llm import substring_dedup
from gleanery.llm.ragged import lengths_to_offsets
from gleanery.llm.substring_dedup import remove_repeated_substrings
from gleanery.llm.suffix_index import (
    build_lcp_array,
    flag_repeated_windows,
    build_suffix_array,
)
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import (
    apply_random_edits,
    create_corpus_df,
    build_corpus,
    generate_text,
    create_dirty_corpus_df,
)
from tests.support import assert_rows_equal


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4), st.integers(1, 70))
def test_lcp_array_matches_common_prefix_lengths(pattern, repeats, limit):
    text = [*pattern * repeats, 0]
    symbols = np.array(text, np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [text[start : start + limit] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [0, *(len(commonprefix(pair)) for pair in pairwise(prefixes))]
    assert build_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


@given(
    st.lists(st.text("ab\0", max_size=20), min_size=1, max_size=6), st.integers(1, 6)
)
def test_flags_repeated_windows_without_spanning_document_boundaries(texts, length):
    seen, expected = set(), []
    for text in texts:
        for window in (text[start : start + length] for start in range(len(text))):
            expected.append(len(window) == length and window in seen)
            seen.add(window)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = lengths_to_offsets([*map(len, texts)])
    assert flag_repeated_windows(data, offsets, length).tolist() == expected


def test_suffix_array_is_sorted_when_shard_is_too_large_for_packed_keys():
    random_symbols = np.random.default_rng(0).integers(1, 200, 2_200_000, np.uint16)
    symbols = np.append(random_symbols, np.zeros(12, np.uint16))
    suffix_array = build_suffix_array(symbols[:-11], 8)
    prefixes = (
        symbols.astype(np.uint8)[suffix_array[:, None] + np.arange(8)]
        .view(">u8")
        .ravel()
    )
    assert np.all(prefixes[:-1] <= prefixes[1:])


def test_removes_duplicate_substrings_and_reports_spans(spark):
    docs_df = create_corpus_df(
        spark, {1: "abcdefg", 2: "xbcdeycdefz", 3: "aaaaaa", 4: "fgx", 5: "éabcé"}
    )
    expected = [
        (1, 7, (), b"abcdefg"),
        (2, 11, ((1, 5), (6, 10)), b"xyz"),
        (3, 6, ((1, 6),), b"a"),
        (4, 3, (), b"fgx"),
        (5, 7, (), "éabcé".encode()),
    ]
    assert_rows_equal(remove_repeated_substrings(docs_df, 4), expected)


def test_matches_brute_force_for_duplicates_shared_passages_and_periodic_texts(spark):
    base = generate_text(300, 1, "bb")
    passage = generate_text(60, 2)
    line = generate_text(12, 3)
    long_text = generate_text(50_000, 4)
    texts = build_corpus(
        *[base] * 12,
        *[apply_random_edits(base, 4, seed) for seed in range(12)],
        *[
            f"{generate_text(30, seed)} {passage} {generate_text(9, -seed, 'cc')}"
            for seed in range(10, 50)
        ],
        *[
            f"{generate_text(30, seed)}\n{line}\n{generate_text(30, seed + 99)}"
            for seed in range(50, 90)
        ],
        *[
            "a" * 700,
            "ab" * 300,
            long_text[5000:5099],
            long_text[7000:7100],
            long_text + long_text[:900],
        ],
    )
    result_df = remove_repeated_substrings(create_dirty_corpus_df(spark, texts))
    assert_rows_equal(result_df, remove_duplicate_substrings(texts, 100))


@pytest.mark.parametrize("crowded, hot", [(10**6, 10**6), (10**6, 3), (2, 10**6)])
def test_result_is_independent_of_partitioning(spark, monkeypatch, crowded, hot):
    sizes = {"PART_WINDOWS": 50, "HOME_BYTES": 16, "SHARD_BYTES": 500}
    for name, value in {
        **sizes,
        "CROWDED_OCCURRENCES": crowded,
        "HOT_OCCURRENCES": hot,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    rng = random.Random(1)
    texts = build_corpus(
        *("".join(rng.choices("ab", k=rng.randrange(160))) for _ in range(30))
    )
    result_df = remove_repeated_substrings(create_corpus_df(spark, texts), 14)
    assert_rows_equal(result_df, remove_duplicate_substrings(texts, 14))
