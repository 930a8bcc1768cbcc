"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections.abc import Sequence
from itertools import combinations, groupby

from tests.llm.corpora import Texts


def runs(positions: set[int]) -> tuple[tuple[int, int], ...]:
    """Merge consecutive positions into half-open ``(start, end)`` spans."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    consecutive_runs = ([pos for _, pos in group] for _, group in grouped)
    return tuple((run[0], run[-1] + 1) for run in consecutive_runs)


def words(text: str | None) -> list[bytes]:
    """Split text into runs of ASCII alphanumerics and non-ASCII bytes, lowercasing only A-Z."""
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def remove_duplicate_substrings(texts: Texts, length: int) -> list[tuple]:
    """Return each document's ID, original byte size, removed spans and remaining bytes."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                extends_span = start + length - 2 in removed
                removed.update(
                    range(start + length - 1 if extends_span else start, start + length)
                )
            seen.add(window)
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        rows.append((doc_id, len(data), runs(removed), remaining_bytes))
    return rows


def remove_duplicate_lines(texts: Texts, window_size: int) -> list[tuple]:
    """Return each document's ID, remaining text, line count, and removed line count and indices."""
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n") if text else [], set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for start in range(len(non_blank_indices) - window_size + 1):
            indices = non_blank_indices[start : start + window_size]
            window = tuple(lines[i].strip(" \t\r") for i in indices)
            removed.update(indices if window in seen else [])
            seen.add(window)
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        rows.append(
            (doc_id, text and remaining_text, len(lines), len(removed), sorted(removed))
        )
    return rows


def find_overlaps(texts: Texts, items: Sequence[tuple], ngram_size: int) -> list[tuple]:
    """Return each document's ID, word count, matched word count and spans, and matched item IDs."""
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        item_words = words(text)
        width = min(len(item_words), ngram_size)
        for start in range(len(item_words) - width + 1 if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + width]), set()).add(
                item_id
            )
    rows = []
    for doc_id, text in texts.items():
        doc_words = words(text)
        hits = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(doc_words) - width + 1):
                if item_ids := ngram_index.get(tuple(doc_words[start : start + width])):
                    hits.update(range(start, start + width))
                    matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(doc_words),
                len(hits),
                runs(hits),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return rows


def edit_distance(a: Sequence, b: Sequence) -> int:
    """Compute the insertion/deletion edit distance with unbanded dynamic programming."""
    row = list(range(len(b) + 1))
    for symbol in a:
        prev_row, row = row, [row[0] + 1]
        for j, other in enumerate(b):
            row.append(
                min(
                    prev_row[j] + 2 * (symbol != other), prev_row[j + 1] + 1, row[j] + 1
                )
            )
    return row[-1]


def shingles(text: str | None) -> list:
    """Return five-word shingles. A text with fewer words, or none, yields a single shingle."""
    tokens = words((text or "").lower())
    return [
        tuple(tokens[i : i + 5]) or text or "" for i in range(max(len(tokens) - 4, 1))
    ]


def cluster_near_duplicates(texts: Texts) -> list[tuple]:
    """Compare all pairs and return each document's ID, cluster ID, cluster size and keep flag."""
    sequences = {doc_id: shingles(text) for doc_id, text in texts.items()}
    shingle_sets = {doc_id: set(sequence) for doc_id, sequence in sequences.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(
        sorted(texts, key=lambda doc_id: len(sequences[doc_id])), 2
    ):
        shorter, longer = sequences[a], sequences[b]
        # A similarity of 0.8 needs four matching pairs per edit, so allow one edit per nine shingles.
        max_edits = (len(shorter) + len(longer)) // 9
        if clusters[a] is clusters[b] or len(longer) - len(shorter) > max_edits:
            continue
        if (
            shingle_sets[a].isdisjoint(shingle_sets[b])
            or sum(s not in shingle_sets[a] for s in longer) > max_edits
        ):
            continue
        if shorter == longer or edit_distance(shorter, longer) <= max_edits:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members), doc_id == min(members))
        for doc_id, members in clusters.items()
    ]


def min_sequence_count(
    lengths: Sequence[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    """Return the number of sequences in an optimal bin packing, found by exhaustive search."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {tuple(sorted([*loads, first]))}
    for i, load in enumerate(loads):
        if load + first <= capacity:
            candidates.add(tuple(sorted([*loads[:i], load + first, *loads[i + 1 :]])))
    return min(
        min_sequence_count(rest, capacity, candidate) for candidate in candidates
    )
