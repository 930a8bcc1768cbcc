"""Tests for near-duplicate clustering, checked against brute-force pairwise alignment."""

import random

import numpy as np
import pyarrow as pa
import pytest

from gleanery.llm import alignment, near_dedup
from gleanery.llm.alignment import edit_distance
from gleanery.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from gleanery.llm.order_minhash import OrderMinHash
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_corpus_df,
    build_corpus,
    generate_text,
    create_dirty_corpus_df,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("strip, narrowest", [(1, 2), (5, 2), (128, 64)])
def test_banded_edit_distance_matches_brute_force(monkeypatch, strip, narrowest):
    monkeypatch.setattr(alignment, "_STRIP", strip)
    monkeypatch.setattr(alignment, "_NARROWEST_BAND", narrowest)
    rng = random.Random(strip)
    for _ in range(300):
        symbols = range(rng.choice([2, 4, 50]))
        a = rng.choices(symbols, k=rng.randrange(rng.choice([8, 50, 200])))
        b = list(a)
        for _ in range(rng.randrange(10)):
            pos = rng.randrange(len(b) + 1)
            b[pos : pos + rng.randrange(6)] = rng.choices(symbols, k=rng.randrange(6))
        distance = brute_force.edit_distance(a, b)
        for limit in {0, max(distance - 1, 0), distance, distance + 9}:
            actual = edit_distance(
                np.array(a, np.uint64), np.array(b, np.uint64), limit
            )
            assert actual == (distance if distance <= limit else None)


def test_sketches_are_sensitive_to_order_and_repetition():
    parts = [generate_text(100, seed) for seed in range(6)]
    minhash = OrderMinHash(sketch_count=200)
    text = " ".join(parts)
    texts = [
        text,
        apply_random_edits(text, 2, 0),
        " ".join(reversed(parts)),
        " ".join(parts * 3),
    ]
    original, *variants = minhash.sketches(minhash.shingles(pa.array(texts)))
    edited_sim, reordered_sim, repeated_sim = (
        np.mean(original == variant) for variant in variants
    )
    assert edited_sim > 0.7 and reordered_sim < 0.1 and repeated_sim < 0.1


def test_clusters_match_brute_force(spark):
    base = generate_text(150, 1)
    passage = generate_text(100, 2)
    edit_chain = [generate_text(120, 3)]
    for seed in range(6):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, seed))
    texts = build_corpus(
        *[
            f"{passage} {generate_text(num_words, num_words, 'bb')}"
            for num_words in range(90, 0, -8)
        ],
        *[
            f"{generate_text(num_words, num_words, 'cc')} {passage}"
            for num_words in range(90, 0, -8)
        ],
        *[apply_random_edits(base, 9 - seed % 10, seed) for seed in range(30)],
        *[
            base.upper(),
            base.replace(" ", ",\n"),
            "two words",
            "Two  words!",
            "?!",
            *edit_chain,
        ],
    )
    expected = brute_force.cluster_near_duplicates(texts)
    assert_rows_equal(
        find_near_duplicates(create_dirty_corpus_df(spark, texts)), expected
    )


def test_finds_all_duplicates_when_documents_share_one_bucket(spark, at_scale):
    class SingleBucketMinHash(OrderMinHash):
        def sketches(self, shingles):
            return np.zeros((len(shingles.bounds) - 1, 1), np.int64)

    texts = dict(
        enumerate(
            apply_random_edits(generate_text(150, seed % 5), seed % 4 + 1, seed)
            for seed in range(60)
        )
    )
    result_df = find_near_duplicates(
        create_corpus_df(spark, texts), SingleBucketMinHash(sketch_count=1)
    )
    assert_rows_equal(result_df, brute_force.cluster_near_duplicates(texts))


def test_avoids_all_pairs_alignment_for_texts_just_below_similarity_threshold(
    spark, monkeypatch
):
    template = generate_text(170, 1)
    base = generate_text(400, 2, "bb")
    texts = [f"{template} {generate_text(30, seed, 'cc')}" for seed in range(400)]
    texts += [apply_random_edits(base, 9, seed) for seed in range(400)]
    pair_counts = []
    original_align = near_dedup._DuplicateClusters.align

    def align_and_count(clusters, pairs):
        original_align(clusters, pairs)
        pair_counts.append(clusters.tried.count())

    monkeypatch.setattr(near_dedup._DuplicateClusters, "align", align_and_count)
    result_df = find_near_duplicates(create_corpus_df(spark, dict(enumerate(texts))))
    assert result_df.where("doc_id < 400 AND NOT kept").isEmpty() and pair_counts[
        -1
    ] < 5 * len(texts)


def test_very_long_texts_are_compared_without_truncation(spark):
    long_text = generate_text(120_000, 1)
    shared_prefix_text = long_text[: len(long_text) * 3 // 4] + generate_text(30_000, 2)
    docs_df = create_dirty_corpus_df(
        spark,
        {1: long_text, 2: apply_random_edits(long_text, 30, 0), 3: shared_prefix_text},
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "class_id"), [(1, "class_id"), (3, "class_id")]
    )
