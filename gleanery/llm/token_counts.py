"""Count WordPiece tokens in a corpus with a longest-match automaton.

Based on Song et al., "Fast WordPiece Tokenization", EMNLP 2021. The paper stores the list of tokens
emitted by each failure link (the failure pops); this implementation stores only their count.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gleanery.llm.batches import get_list_offsets, map_blocks
from gleanery.llm.corpus import cast_id_to_long, sanitize_text
from gleanery.llm.ragged import totals
from gleanery.llm.shipping import broadcast_model

# This prefix marks a piece that continues a word.
CONTINUATION_PREFIX = "##"
# Each distinct word is tokenized once per block, so larger blocks mean less work.
BLOCK_BYTES = 8 << 20

# A word is a single punctuation mark or ASCII symbol, or a run of any other characters.
_PUNCTUATION = r"\p{P}$+<=>^`|~"
_WORD_PATTERN = f"[{_PUNCTUATION}]|[^{_PUNCTUATION}]+"
_WORD_START_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_WORD_START, _MID_WORD, _DEAD_END = 0, 1, -1


def read_vocabulary(model_path: str) -> list[str]:
    """Load a SentencePiece vocabulary in WordPiece format.

    Any single-character piece may start a word.
    """
    model = SentencePieceProcessor(model_file=model_path)
    pieces = set()
    for piece_id in range(model.get_piece_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        stripped = piece.removeprefix(_WORD_START_MARK)
        if stripped == piece:
            pieces.add(CONTINUATION_PREFIX + stripped)
        if stripped != piece or len(stripped) == 1:
            pieces.add(stripped)
    return sorted(pieces - {""})


class PieceCounter:
    """A vocabulary trie that counts a word's greedy longest-match pieces in a single pass.

    When a node has no edge for a character, its failure link points to the state reached after
    emitting the longest matching prefix pieces. ``pops`` holds the number of pieces emitted.
    """

    def __init__(self, vocabulary: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.links = [_DEAD_END] * len(self.edges)
        self.pops = [0] * len(self.edges)
        self.word = regex.compile(_WORD_PATTERN)

        queue = deque([_WORD_START, _MID_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.links[node], self.pops[node] = _MID_WORD, 1
                else:
                    self.links[node], pops = self._walk(self.links[parent], character)
                    self.pops[node] = self.pops[parent] + pops

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _MID_WORD if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _walk(self, node: int, characters: str) -> tuple[int, int]:
        """Consume ``characters`` and return the final node and the number of pieces emitted."""
        edges = self.edges
        links = self.links
        pops = self.pops
        count = 0
        for character in characters:
            while node != _DEAD_END and character not in edges[node]:
                count += pops[node]
                node = links[node]
            if node == _DEAD_END:
                break
            node = edges[node][character]
        return node, count

    def pieces(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        node, count = self._walk(_WORD_START, word)
        while node not in (_MID_WORD, _DEAD_END):
            count += self.pops[node]
            node = self.links[node]
        return count if node == _MID_WORD else 0

    def tally(self, chunk: str) -> tuple[int, int, int]:
        """Count the words, tokens and unknown words in a string that contains no whitespace."""
        if chunk.isalnum():
            count = self.pieces(chunk)
            return (1, count, 0) if count else (1, 1, 1)
        counts = [self.pieces(word) for word in self.word.findall(chunk)]
        return len(counts), sum(counts) + counts.count(0), counts.count(0)


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Count the WordPiece tokens in each text, in time linear in its length.

    Text is split on whitespace, and each punctuation mark counts as a word. There is no word length
    limit; a word that cannot be tokenized counts as one unknown token. Null or empty texts have
    zero tokens. Every input row produces a result, including rows with null or duplicate ids.

    Args:
        vocabulary: the WordPiece vocabulary, with continuation pieces prefixed by ``##``.

    Returns:
        ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` (included in ``n_tokens``).
    """
    counter = broadcast_model(docs.sparkSession, PieceCounter(vocabulary))

    def count_block_tokens(block: pa.RecordBatch) -> list:
        chunks = pc.utf8_split_whitespace(block["text"])
        encoded = pc.dictionary_encode(chunks.flatten())
        counts_iter = map(counter.value.tally, encoded.dictionary.to_pylist())
        counts = np.fromiter(counts_iter, np.dtype((np.int32, 3)))
        indices = encoded.indices.to_numpy()
        offsets = get_list_offsets(chunks)
        return [
            block["doc_id"],
            *(totals(column[indices], offsets) for column in counts.T),
        ]

    schema = "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    return map_blocks(
        docs.select(cast_id_to_long(), sanitize_text()),
        count_block_tokens,
        schema,
        BLOCK_BYTES,
    )
