"""Tests for the longest-match automaton against greedy matching and a WordPiece tokenizer."""

from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from gleanery.llm.queries import COUNTING_VOCABULARY, get_tokenizer_path
from gleanery.llm.token_counts import PieceCounter, count_tokens, read_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=5)
)


def greedy_token_count(word: str, vocabulary: set[str], prefix: str = "") -> int:
    for end in range(len(word), 0, -1):
        if prefix + word[:end] in vocabulary:
            suffix_count = greedy_token_count(word[end:], vocabulary, "##")
            return 1 if end == len(word) else suffix_count and suffix_count + 1
    return 0


@given(
    st.sets(PIECES, max_size=14),
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=9),
)
def test_automaton_counts_match_greedy_matching(vocabulary, words):
    counter = PieceCounter(vocabulary)
    assert list(map(counter.pieces, words)) == [
        greedy_token_count(word, vocabulary) for word in words
    ]


def test_failure_link_emits_multiple_tokens():
    counter = PieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [counter.pieces(word) for word in ("abcdz", "abcdx", "abcdy", "abcd")] == [
        4,
        1,
        3,
        0,
    ]


def test_counts_match_wordpiece_tokenizer(spark):
    vocabulary = read_vocabulary(get_tokenizer_path(COUNTING_VOCABULARY))
    token_ids = {token: index for index, token in enumerate(["[UNK]", *vocabulary])}
    tokenizer = Tokenizer(models.WordPiece(token_ids, max_input_chars_per_word=10_000))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def get_expected_counts(text: str | None) -> tuple[int, int, int]:
        encoding = tokenizer.encode(text or "")
        return len(set(encoding.word_ids)), len(encoding), encoding.ids.count(0)

    texts = [
        *(generate_text(80, 1, name) for name in SYLLABLES),
        "##a $5, " + "long" * 90,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, "no id"),
        (99, generate_text(120_000, 2)),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id int, text string")
    )
    assert_rows_equal(
        count_tokens(docs_df, vocabulary),
        [(doc_id, *get_expected_counts(text)) for doc_id, text in rows],
    )
