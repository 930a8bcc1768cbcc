"""Tests for the ID deduplication and array helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gleanery.llm.batches import blocks
from gleanery.llm.corpus import deduplicate_by_id
from gleanery.llm.fingerprints import winnow
from gleanery.llm.ragged import lengths_to_offsets
from gleanery.llm.words import split_words
from tests.llm import brute_force
from tests.support import assert_rows_equal


def test_deduplicates_by_id_and_logs_null_and_duplicate_ids(spark, caplog):
    rows = [
        (1, "a", 1),
        (1, "b", 2),
        (1, None, 3),
        (2, "c", 4),
        (None, "d", 5),
        *[(3, "", 6)] * 2,
    ]
    docs_df = spark.createDataFrame(rows, "doc_id int, text string, row int")
    assert_rows_equal(
        deduplicate_by_id(docs_df), [(1, "b", 2), (2, "c", 4), (3, "", 6)]
    )
    assert (
        "left out 1 rows without doc_id, and kept one row each for 2 repeated"
        in caplog.text
    )


def test_blocks_split_on_byte_and_row_limits_without_dropping_rows():
    batch = pa.record_batch(
        {"text": ["abc", None, "de", "long enough", "", "", "", "f"]}
    )
    assert [len(block) for block in blocks([batch], max_bytes=5, max_rows=3)] == [
        3,
        1,
        3,
        1,
    ]


@given(st.lists(st.text("aB0é_ \n\0", max_size=12), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_are_equal(texts):
    result, _ = split_words(pa.array(["cut off", *texts]).slice(1))
    words = [
        result.data[start:end].tobytes()
        for start, end in zip(result.starts, result.ends)
    ]
    words_by_text = [
        words[start:end] for start, end in zip(result.bounds, result.bounds[1:])
    ]
    assert words_by_text == [brute_force.words(text) for text in texts]
    assert (
        len(set(zip(words, result.hashes)))
        == len(set(words))
        == len(set(result.hashes))
    )


@given(
    st.lists(st.text("ab", max_size=30), min_size=1),
    st.integers(1, 4),
    st.integers(0, 4),
)
def test_winnowing_selects_one_consistent_fingerprint_per_window(
    texts, ngram_size, slack
):
    joined = "".join(texts)
    window_size = ngram_size + slack
    offsets = lengths_to_offsets([len(text) for text in texts])
    selections, starts = {}, []
    for record in zip(
        *winnow(
            np.frombuffer(joined.encode(), np.uint8), offsets, ngram_size, window_size
        )
    ):
        fingerprint, _, position, first, end = record
        for start in range(first, end):
            selection = fingerprint, position - start
            assert (
                selections.setdefault(joined[start : start + window_size], selection)
                == selection
            )
            starts.append(start)
    assert starts == [
        i for a, b in zip(offsets, offsets[1:]) for i in range(a, b - window_size + 1)
    ]
