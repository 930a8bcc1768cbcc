"""Test that ordered single-file output is sorted in parallel and not buffered by the writer task."""

import pytest
from pyspark.sql import functions as F

from gleanery.sources.sinks import write_lines
from tests.costs import measured
from tests.support import read_output_lines, settings

# Produce many sorted partitions of unequal size, each read back as several input splits.
SMALL_PARTITIONS_CONFIG = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "4096",
}


@pytest.fixture
def small_parts(spark):
    spark.conf.set("parquet.block.size", "4096")
    with settings(spark, SMALL_PARTITIONS_CONFIG):
        yield
    spark.conf.unset("parquet.block.size")


def test_single_file_write_avoids_single_task_sort(spark, tmp_path, small_parts):
    df = spark.range(30_000).selectExpr("id * 7 % 30000 AS n")
    output_dir = tmp_path / "reports [1]" / "out"
    with measured(spark) as metrics:
        write_lines(
            df, F.expr("string(n)"), str(output_dir), [F.desc("n")], single_file=True
        )
    assert read_output_lines(output_dir) == [str(n) for n in reversed(range(30_000))]
    assert len(list(output_dir.glob("part-*"))) == 1 and list(
        output_dir.parent.iterdir()
    ) == [output_dir]
    assert metrics.lone_task_bytes == 0


def test_empty_input_writes_one_empty_file(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_lines(
        spark.range(9).where("id < 0"),
        F.lit("line"),
        str(output_dir),
        ["id"],
        single_file=True,
    )
    assert (
        len(list(output_dir.glob("part-*"))) == 1
        and read_output_lines(output_dir) == []
    )
