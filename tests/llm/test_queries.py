"""Tests for the built-in corpus queries and the pipeline on sample and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gleanery.llm import queries, queries_sql
from gleanery.sources.scratch import store
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_folder,
    collect_rows,
    run_sql,
)

QUERIES = [
    corpus_pipeline.run,
    queries.near_copies,
    queries.archived_pages,
    queries.token_counts,
    queries.exact_copies,
    queries.repeated_substrings,
    queries.quality_scores,
    queries.contamination,
    queries.repeated_lines,
    queries.languages,
    queries.packed_pieces,
]


def run_all(spark, data_dir: str) -> dict[str, Future]:
    """Materialize all query results concurrently, since a single query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            query.__name__: pool.submit(
                lambda query: store(query(spark, data_dir)), query
            )
            for query in QUERIES
        }


@pytest.fixture(scope="module")
def sample() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="module")
def results(spark, sample) -> dict[str, Future]:
    return run_all(spark, sample)


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return dict(run_sql("SELECT doc_id, text FROM documents", sample))


@pytest.mark.parametrize(
    "name", ["exact_copies", "contamination", "archived_pages", "repeated_lines"]
)
def test_query_matches_reference_sql(results, sample, name):
    assert assert_matches_sql(
        results[name].result(), getattr(queries_sql, name.upper()), sample
    )


def test_every_document_has_at_least_one_token_per_word(results, texts):
    counts = collect_rows(results["token_counts"].result())
    assert sorted(row[0] for row in counts) == sorted(texts)
    assert all(
        num_tokens >= num_words >= len(texts[doc_id].split())
        for doc_id, num_words, num_tokens, _ in counts
    )


def test_repeated_substrings_match_brute_force(results, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force.remove_duplicate_substrings(
            texts, 100
        )
    ]
    assert_rows_equal(results["repeated_substrings"].result(), expected)


def test_near_duplicates_match_brute_force(results, texts):
    assert_rows_equal(
        results["near_copies"].result(), brute_force.cluster_near_duplicates(texts)
    )


def test_quality_is_predicted_for_held_out_documents(results, sample):
    labels = dict(run_sql("SELECT doc_id, quality FROM labels", sample))
    predictions = collect_rows(results["quality_scores"].result())
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in predictions
    )
    correct = [
        labels[doc_id] == pred
        for doc_id, held_out, _, pred in predictions
        if held_out and doc_id in labels
    ]
    assert np.mean(correct) >= 0.93


def test_languages_are_predicted_for_held_out_documents(results, sample):
    labels = dict(run_sql("SELECT doc_id, lang FROM documents", sample))
    predictions = collect_rows(results["languages"].result())
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, held_out, *_ in predictions
    )
    assert (
        np.mean(
            [
                labels[doc_id] == pred
                for doc_id, held_out, pred, *_ in predictions
                if held_out
            ]
        )
        >= 0.97
    )
    assert np.mean([rejected for *_, rejected in predictions]) <= 0.01


def test_packed_pieces_match_tokenizer_with_near_optimal_sequence_count(results, texts):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    expected = []
    for doc_id, encoding in zip(texts, tokenizer.encode_batch(list(texts.values()))):
        ids = np.array([*encoding.ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            piece_tokens = ids[start : start + 4096]
            expected.append(
                (doc_id, piece, start, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    packed_df = results["packed_pieces"].result()
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)

    loads = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df["sequence_id", "offset", "length"])
    ):
        assert loads[sequence_id] == offset
        loads[sequence_id] += length
    assert max(loads.values()) <= 4096 and len(loads) <= ceil(loads.total() / 4096) + 1


def test_pipeline_excludes_duplicate_and_contaminated_documents(results, texts):
    packed_ids = {doc_id for doc_id, *_ in collect_rows(results["run"].result())}
    cluster_ids = dict(
        collect_rows(results["near_copies"].result()["doc_id", "class_id"])
    )
    contaminated_df = results["contamination"].result().where("contaminated")
    assert (
        len({cluster_ids[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.8 * len(texts)
    )
    assert packed_ids.isdisjoint(doc_id for doc_id, *_ in collect_rows(contaminated_df))


def test_each_stage_drops_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(20, 99)
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )
    rows = [(doc_id, generate_text(200, doc_id), "aa") for doc_id in range(30)]
    rows += [
        (30, None, "aa"),
        (31, "καλημέρα σας", None),
        (None, "no id", None),
        rows[0],
    ]
    rows += [
        (32, rows[1][1] + "\n", None),
        (33, apply_random_edits(rows[2][1], 2, 0), "aa"),
    ]
    rows += [(34, f"{generate_text(200, 34)} {benchmark_text}", "aa")]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )

    columns = docs_df.columns
    remaining_ids = set(range(35))
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, [{30, 31}, {1}, {33}, {34}, set()]
    ):
        assert docs_df.columns == columns
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= dropped_ids
        assert sorted(doc_id for doc_id, *_ in collect_rows(docs_df)) == sorted(
            remaining_ids
        ), name


def test_empty_tables_yield_empty_results_with_same_schema(
    spark, results, sample, tmp_path
):
    for name in ("documents", "labels", "benchmark", "pages"):
        schema = pq.ParquetDataset(f"{sample}/{name}.parquet").schema
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    for name, future in run_all(spark, str(tmp_path)).items():
        assert future.result().isEmpty(), name
        assert future.result().dtypes == results[name].result().dtypes, name
