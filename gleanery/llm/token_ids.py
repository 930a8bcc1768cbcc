"""Encode batches of text as token ids using a Hugging Face ``tokenizers`` file."""

import os
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gleanery.llm.batches import get_list_offsets, lists
from gleanery.llm.ragged import lengths_to_offsets

# Per-worker token id cache size, in words. There is no eviction, as frequent words appear early.
REMEMBERED_WORDS = 1 << 18

_ID_LISTS = pa.list_(pa.uint32())
_WORDS_PER_CALL = 1000
# Latin letters followed by optional trailing punctuation.
_PLAIN_CHUNK = "^(?P<word>[A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<marks>[!#$%&*,.:;?]*)$"
_PROBE = " Two  WORDS,\tthen\n\nMore!#$%&*,.:;? 12 . Été... it's unfathomableness "


class Encoder:
    """Produces the same token ids as tokenizing each full text, without adding special tokens.

    Many tokenizers ignore case and whitespace and split words from punctuation. If a probe confirms
    that this one does, each distinct word is tokenized only once, which is several times faster.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LISTS)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        ids = self._by_words(texts) if self._treats_words_apart else self._whole(texts)
        return ids.flatten().to_numpy(), get_list_offsets(ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _treats_words_apart(self) -> bool:
        added = self._tokenizer.get_added_tokens_decoder().values()
        probes = pa.array(
            [_PROBE, *(f"{token.content} a{token.content}." for token in added)]
        )
        return self._by_words(probes) == self._whole(probes)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _ID_LISTS)

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        chunks = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = pc.dictionary_encode(chunks.flatten())

        # Split each chunk into (word, trailing punctuation), or (chunk, "") if it does not match.
        word, suffix = pc.extract_regex(encoded.dictionary, _PLAIN_CHUNK).flatten()
        parts = [
            pc.coalesce(pc.ascii_lower(word), encoded.dictionary),
            suffix.fill_null(""),
        ]
        words = pc.dictionary_encode(pa.concat_arrays(parts))
        interleaved_indices = words.indices.to_numpy().reshape(2, -1).T.ravel()
        by_part = self._look_up(words.dictionary).take(interleaved_indices)
        by_chunk = lists(by_part.flatten(), get_list_offsets(by_part)[::2]).take(
            encoded.indices
        )
        return lists(
            by_chunk.flatten(), get_list_offsets(by_chunk)[get_list_offsets(chunks)]
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, tokenizing any cache misses."""
        # It is cheaper to build the hash table on the small input and probe with the large cache.
        matches = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        rows = np.full(len(words) + 1, -1)
        rows[matches] = np.arange(len(matches))

        is_lower = np.asarray(
            pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        )
        lower, other = (
            np.flatnonzero((rows[:-1] < 0) & mask) for mask in (is_lower, ~is_lower)
        )
        misses = np.concatenate([lower, other])
        rows[misses] = len(matches) + np.arange(len(misses))
        id_arrays = [self._word_ids]
        for encode, indices in [
            (self._encode_bare, lower),
            (self._encode_words, other),
        ]:
            id_arrays += map(
                encode, batched(np.asarray(words.take(indices)), _WORDS_PER_CALL)
            )

        ids = pa.concat_arrays(id_arrays)
        if len(self._words) < REMEMBERED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(misses)]),
                ids,
            )
        return ids.take(rows[:-1])

    def _encode_bare(self, words: tuple[str, ...]) -> pa.ListArray:
        """Encode a-z words directly with the model; they need no normalizer or pre-tokenizer."""
        tokenize = self._tokenizer.model.tokenize
        return pa.array(
            [[token.id for token in tokenize(word)] for word in words], _ID_LISTS
        )

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return lists(np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths))
