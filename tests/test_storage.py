"""Test reading files, publishing results and upserting into tables."""

import gzip
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gleanery.operators.crawl import select_manifest_paths
from gleanery.sources import keyed_table, sinks
from gleanery.sources.keyed_table import JsonLog, KeyedTable, by_hash
from gleanery.sources.lines import read_numbered_lines
from gleanery.sources.manifest import read_listed_files, read_manifest
from gleanery.sources.ratings import read_ratings
from gleanery.sources.scratch import IterationCheckpointer, scratch_scope, store
from tests.support import (
    assert_rows_equal,
    read_output_lines,
    get_physical_plan,
    settings,
    write_text,
)


def test_malformed_rating_fields_become_null(spark, tmp_path):
    # The malformed lines are synthetic test data.
    path = write_text(tmp_path / "ratings.csv", ['u,"a,b",4.5,1', "u,i,five,2", "u,i"])
    expected = [("u", "a,b", 4.5, "1"), ("u", "i", None, "2"), ("u", "i", None, None)]
    assert_rows_equal(read_ratings(spark, path), expected)


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = ["x" * (n % 7) for n in range(300)]
    file_names = ["a b+c%.txt", "é.txt"]
    for name in file_names:
        write_text(tmp_path / name, lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual = read_numbered_lines(spark, str(tmp_path)).drop("path")
    assert_rows_equal(
        actual,
        [(name, *line) for name in file_names for line in enumerate(lines, start=1)],
    )


def test_reads_only_files_within_manifest_limit(spark, tmp_path):
    (tmp_path / "z[1].gz").write_bytes(gzip.compress(b"zipped\n"))
    for name in ("plain", "beyond"):
        write_text(tmp_path / name, [name])
    manifest = write_text(
        tmp_path / "list", ["z[1].gz", "", "missing", "plain", "plain", "beyond"]
    )
    selected_paths = select_manifest_paths(
        read_manifest(spark, manifest), 5, f"{tmp_path}/"
    )
    assert_rows_equal(read_listed_files(selected_paths), [("zipped", 1), ("plain", 2)])


@pytest.mark.parametrize("key_type", [int, str])
def test_counts_are_sorted_by_key_across_files(spark, tmp_path, key_type):
    keys = [key_type(n * 37 % 101) for n in range(101)]
    counts = spark.createDataFrame([(key, 1) for key in keys], ["term", "n"])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sinks.write_counts(counts, str(tmp_path / "out"), ordered=True)
    assert len(list(tmp_path.glob("out/part-*"))) > 1
    assert read_output_lines(tmp_path / "out") == [f"({key},1)" for key in sorted(keys)]


def test_rerun_overwrites_output_only_on_success(spark, tmp_path):
    output_dir, df = tmp_path / "out", spark.range(2)
    sinks.write_lines(df, F.lit("old"), str(output_dir))
    sinks.write_lines(df, F.lit("new"), str(output_dir), single_file=True)
    with pytest.raises(PySparkException):
        sinks.write_lines(
            df, F.expr("IF(id = 0, 'half', raise_error('stop'))"), str(output_dir)
        )

    assert (
        read_output_lines(output_dir) == ["new", "new"]
        and len(list(output_dir.glob("part-*"))) == 1
    )
    assert read_output_lines(tmp_path / sinks.REPLACED_FOLDER) == ["old", "old"]
    assert not list(tmp_path.glob(f"{sinks.STAGING_PREFIX}*"))


def files(df) -> list[Path]:
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(2))
    first_files = files(first_df)
    assert_rows_equal(
        checkpointer.store(first_df.selectExpr("id + 1 AS id")), [(1,), (2,)]
    )
    assert first_files and not any(file.exists() for file in first_files)


def test_scratch_scope_deletes_only_its_own_files_from_checkpoint_dir(spark):
    outer_files = files(store(spark.range(3)))
    with scratch_scope(spark):
        inner_files = files(store(spark.range(3)))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        file.is_relative_to(checkpoint_dir) for file in outer_files + inner_files
    )
    assert all(file.exists() for file in outer_files) and not any(
        file.exists() for file in inner_files
    )


def test_keyed_table_preserves_upserts_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FOLDERS_PER_MERGE", 2)
    table = KeyedTable(spark, str(tmp_path), "key bigint, value int", ["key"])
    snapshots = [{}]
    for version in range(7):
        keys_df = spark.range(version, version + 3, numPartitions=1).toDF("key")
        table.upsert(keys_df.withColumn("value", F.lit(version)), version)
        table.upsert(keys_df.withColumn("value", F.lit(-1)), version)
        snapshots.append(
            snapshots[-1] | dict.fromkeys(range(version, version + 3), version)
        )

    assert table.next_version() == 7 and len(table.superseded()) == 4
    assert_rows_equal(table.read(), snapshots[7].items())
    for before_version in (0, 3, 6):
        assert_rows_equal(table.read(before_version), snapshots[before_version].items())
    filtered_df = table.read(among=store(spark.range(2, 7, 4).toDF("key")))
    assert "GreaterThanOrEqual(key,2), LessThanOrEqual(key,6)" in get_physical_plan(
        filtered_df
    )
    assert_rows_equal(filtered_df, [(2, 2), (6, 6)])
    assert table.read(among=store(spark.range(0).toDF("key"))).isEmpty()


def test_key_lookup_prunes_unmatched_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key bigint", ["key"], by_hash)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.upsert(spark.range(200_000).toDF("key"), 0)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        boundary_keys_df = table.read(
            among=store(spark.range(0, 200_000, 199_999).toDF("key"))
        )
        assert sorted(boundary_keys_df.collect()) == [(0,), (199_999,)]
        scan = (
            boundary_keys_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        )
    assert 2 <= scan.metrics().apply("numOutputRows").value() < 200_000 / 3


def test_json_log_appends_are_idempotent_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FOLDERS_PER_MERGE", 2)
    log = JsonLog(spark, str(tmp_path), "id bigint")
    for version in (0, 1, 1, 3, 4):
        log.append(
            spark.range(version, version + 2), F.to_json(F.struct("id")), version
        )
    assert len({Path(uri).parent for uri in log.read().inputFiles()}) == 2
    assert_rows_equal(log.read(), [(n,) for n in (0, 1, 1, 2, 3, 4, 4, 5)])
