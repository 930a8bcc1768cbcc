"""Readers for a web crawl manifest and the files it lists."""

import posixpath
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.balance import count_rows_by_key, union_all
from gleanery.sources import filesystem
from gleanery.sources.lines import read_lines, read_numbered_lines
from gleanery.sources.tables import empty_table

# Object store listings have high latency but parallelize well.
_LISTING_THREADS = 16


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or compressed manifest file as ``line_no`` and ``path``, one row per line."""
    return read_numbered_lines(spark, path).selectExpr("line_no", "line AS path")


def read_listed_files(manifest_paths: DataFrame) -> DataFrame:
    """Read every ``line`` of the files returned by ``select_manifest_paths``.

    Blank entries and missing files are skipped. A file listed multiple times is read once, with
    its entry count in ``copies``. As with any scan, only the file names are collected to the
    driver, and each parent folder is listed once.
    """
    spark = manifest_paths.sparkSession
    files = count_rows_by_key(
        manifest_paths.where(F.trim("path") != ""), "uri"
    ).collect()
    path_parts = [posixpath.split(file.uri.rstrip("/")) for file in files]
    folders = list({folder for folder, _ in path_parts})
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        listings = pool.map(
            lambda folder: filesystem.list_names(spark, folder or "."), folders
        )
        names_by_folder = dict(zip(folders, map(set, listings)))

    uris_by_copy_count = defaultdict(list)
    for file, (folder, name) in zip(files, path_parts):
        if name in names_by_folder[folder]:
            uris_by_copy_count[file.row_count].append(filesystem.escape_glob(file.uri))
    scans = [
        read_lines(spark, uris).withColumn("copies", F.lit(copy_count))
        for copy_count, uris in uris_by_copy_count.items()
    ]
    return union_all(scans or [empty_table(spark, "line string, copies int")])
