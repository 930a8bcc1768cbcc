"""A Python data source that reads and writes WARC files, with one row per record.

Tasks open files through Arrow filesystems, which support local and mounted directories, HDFS, S3
and GCS. The path must be on storage shared by all executors.
"""

import io
import operator
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.llm.batches import blocks
from gleanery.llm.warc_format import pack_record, scan_records
from gleanery.session import register_pickle_by_value
from gleanery.sources import filesystem

# Maps column names to WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "content_type": "Content-Type",
}
# The full schema. The last two columns hold the content block: HTTP headers, if any, and payload.
COLUMNS = {
    **dict.fromkeys(HEADERS, "string"),
    "content_length": "bigint",
    "http_head": "string",
    "payload": "binary",
}
# Target partition size when combining small input files, and the rollover size for output files.
PARTITION_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1 << 10
_HTTP_HEADER_TERMINATOR = b"\r\n\r\n"
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, *_ = urlsplit(path)
    fs_path = (
        path.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        if scheme
        else path
    )
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(fs_path)
    arrow_fs, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return arrow_fs, root.rstrip("/") + fs_path


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    if isinstance(predicate, api.In) and None in predicate.value:
        return False
    is_supported = type(predicate) in (api.IsNull, api.IsNotNull, *_COMPARISONS)
    return is_supported and predicate.attribute[0] in (*HEADERS, "content_length")


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _split_block(content_type: str | None, block: bytes) -> dict:
    if not (content_type or "").startswith("application/http"):
        return {"http_head": None, "payload": block}
    head, _, payload = block.partition(_HTTP_HEADER_TERMINATOR)
    return {"http_head": head.decode("latin-1"), "payload": payload}


class WarcReader(api.DataSourceReader):
    """Groups whole files into partitions and applies header filters before reading content."""

    def __init__(self, path: str, schema: StructType, min_partitions: int):
        self._path = path
        self._schema = schema
        self._min_partitions = min_partitions
        self._conditions: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self._conditions = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        arrow_fs, path = _resolve_filesystem(self._path)
        files = [arrow_fs.get_file_info(path)]
        if not files[0].is_file:
            entries = arrow_fs.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file for file in entries if file.path.endswith((".warc", ".warc.gz"))
            ]
            files = sorted(
                (file for file in files if file.is_file), key=lambda file: -file.size
            )
        target_bytes = min(
            sum(file.size for file in files) / self._min_partitions, PARTITION_BYTES
        )
        groups, group_bytes = [[]], 0
        for file in files:
            if group_bytes and group_bytes + file.size > target_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(group) for group in groups]

    def _rows(self, paths: list[str]) -> Iterator[dict]:
        arrow_fs, _ = _resolve_filesystem(self._path)
        needs_block = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        for path in paths:
            with io.BufferedReader(
                arrow_fs.open_input_file(path), _BATCH_BYTES
            ) as file:
                for headers, read_block in scan_records(file):
                    row = {
                        column: headers.get(name.lower())
                        for column, name in HEADERS.items()
                    }
                    row["content_length"] = int(headers["content-length"])
                    if all(
                        _evaluate_filter(predicate, row)
                        for predicate in self._conditions
                    ):
                        if needs_block:
                            row |= _split_block(row["content_type"], read_block())
                        yield row

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        for row in self._rows(partition.value):
            rows.append(row)
            buffered_bytes += _ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    drafts: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes staging files that readers ignore, then commits only those from successful tasks."""

    DRAFT = ".draft"

    def __init__(self, path: str, file_bytes: int):
        self._path, self._file_bytes = path, file_bytes

    @staticmethod
    def _member(row: dict) -> bytes:
        headers = {
            name: row[column] for column, name in HEADERS.items() if row.get(column)
        }
        head = (
            row["http_head"].encode("latin-1") + _HTTP_HEADER_TERMINATOR
            if row.get("http_head")
            else b""
        )
        return pack_record(headers, head + (row.get("payload") or b""))

    def write(self, iterator: Iterable[pa.RecordBatch]) -> _WarcCommitMessage:
        arrow_fs, output_dir = _resolve_filesystem(self._path)
        arrow_fs.create_dir(output_dir)
        members = (
            self._member(row) for batch in blocks(iterator) for row in batch.to_pylist()
        )
        staging_paths = []
        for first_member in members:
            staging_paths.append(f"{output_dir}/{uuid.uuid4().hex}.warc.gz{self.DRAFT}")
            with arrow_fs.open_output_stream(
                staging_paths[-1], None, _BATCH_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(staging_paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        arrow_fs, output_dir = _resolve_filesystem(self._path)
        arrow_fs.create_dir(output_dir)
        for message in messages:
            for staging_path in message.drafts:
                arrow_fs.move(staging_path, staging_path.removesuffix(self.DRAFT))


class WarcDataSource(api.DataSource):
    """The ``warc`` data source. Supports the ``minPartitions`` and ``fileBytes`` options."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(
            self.options["path"], schema, int(self.options.get("minPartitions", 1))
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(
            self.options["path"], int(self.options.get("fileBytes", PARTITION_BYTES))
        )


def _build_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} {COLUMNS[column]}" for column in columns)


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a schemeless path with the session's default filesystem, which Arrow cannot infer."""
    return filesystem.join(*filesystem.split(spark, path))


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable Python filter pushdown, which it requires."""
    register_pickle_by_value()
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves formats through the calling thread's active session, which a new thread lacks.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Iterable[str] = tuple(COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read records from a WARC file, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Predicates in ``where`` on header columns are pushed down. A record's content block is decoded
    only if the record passes them and ``columns`` includes ``http_head`` or ``payload``. A corrupt
    archive raises an error.
    """
    register(spark)
    reader = spark.read.format("warc").schema(_build_schema(columns))
    reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
    records = reader.load(_qualify_path(spark, path))
    # Spark 4.1 applies the filters last pushed into a Python source to every use of the same
    # DataFrame. observe() acts as a pushdown barrier, so the result is safe to reuse.
    return records.where(where).observe(
        f"warc-{uuid.uuid4().hex}", F.count("*").alias("records")
    )


def write_warc(
    records: DataFrame, path: str, file_bytes: int = PARTITION_BYTES
) -> None:
    """Append rows with any subset of ``COLUMNS`` to a WARC directory, omitting null headers."""
    register(records.sparkSession)
    writer = records.write.format("warc").option("fileBytes", file_bytes).mode("append")
    writer.save(_qualify_path(records.sparkSession, path))
