"""Readers for rating files, and storage for the deliveries ingested from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.operators.balance import lookup_join, repartition_small_scan
from gleanery.operators.deliveries import (
    STATUS_ACCEPTED,
    get_accepted_lines,
    parse_rating_lines,
    get_rejected_lines,
)
from gleanery.sources import filesystem
from gleanery.sources.scratch import store, materialize_with_metrics
from gleanery.sources.sinks import publishing
from gleanery.sources.tables import SCHEMAS, read_folders

_ACCEPTED_SCHEMA = f"file_name string, line_no bigint, {SCHEMAS['ratings']}"
_QUARANTINE_SCHEMA = f"{_ACCEPTED_SCHEMA}, status string, line string"


def read_ratings(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read headerless ``user,item,rating,ts`` files. A missing or unreadable field is null.

    ``options`` go to Spark's CSV reader.
    """
    return spark.read.schema(SCHEMAS["ratings"]).options(**options).csv(path)


def read_rating_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Like ``read_ratings``, but stream the files as they arrive in a folder."""
    return spark.readStream.schema(SCHEMAS["ratings"]).options(**options).csv(path)


class DeliveryFolder:
    """Storage for ingested rating files: a typed table, a quarantine table and a file manifest.

    Each load commits all three tables atomically as one subfolder. A delivery is identified by
    its file name, which also determines its order, and by a checksum of its lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def load_count(self) -> int:
        """Return the number of loads that ingested at least one new file."""
        return len(self._loads())

    def accepted(self) -> DataFrame:
        """Return the valid ratings from all loads."""
        return self._read("accepted", _ACCEPTED_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines from all loads, with their raw text and ``status``."""
        return self._read("quarantine", _QUARANTINE_SCHEMA)

    def with_status(self) -> DataFrame:
        """Return all accepted and rejected lines, with their parsed fields and ``status``."""
        accepted_lines = self.accepted().withColumn("status", F.lit(STATUS_ACCEPTED))
        return accepted_lines.unionByName(self.quarantine().drop("line"))

    def add(self, lines: DataFrame) -> int:
        """Ingest the files that have not been loaded yet and return their count.

        Args:
            lines: input rows with ``file_name``, ``line_no`` and ``line`` columns.

        Raises:
            ValueError: if a previously loaded file name has different content, or if two files
                with different ``path`` values share a name. Nothing is loaded in either case.
        """
        path = "path" if "path" in lines.columns else "file_name"
        incoming_files = lines.groupBy("file_name").agg(
            F.count("*").alias("row_count"),
            F.bit_xor(F.xxhash64("line_no", "line")).alias("digest"),
            (F.min(F.xxhash64(path)) < F.max(F.xxhash64(path))).alias("is_ambiguous"),
        )
        loaded_files = self._read("files", "file_name string, digest bigint")
        loaded_files = loaded_files.selectExpr(
            "file_name", "digest AS known_digest", "true AS is_known"
        )
        files, metrics = materialize_with_metrics(
            incoming_files.join(loaded_files, "file_name", "left"),
            new=F.count_if(F.isnull("is_known")),
            clash=F.expr(
                "min(IF(is_ambiguous OR digest <> known_digest, file_name, NULL))"
            ),
        )
        if metrics["clash"] is not None:
            raise ValueError(
                f"two deliveries are named {metrics['clash']!r}; rename the newer one"
            )
        if metrics["new"]:
            files = files.where("is_known IS NULL").select(
                "file_name", "row_count", "digest"
            )
            new_lines = lookup_join(
                lines, files.select("file_name"), "file_name", "left_semi", loads=files
            )
            parsed_lines = store(
                parse_rating_lines(
                    repartition_small_scan(
                        new_lines.select("file_name", "line_no", "line")
                    )
                )
            )
            load_path = filesystem.join(self._path, f"load-{self.load_count() + 1:06d}")
            with publishing(self._spark, load_path) as staging_path:
                get_accepted_lines(parsed_lines).write.parquet(
                    filesystem.join(staging_path, "accepted")
                )
                get_rejected_lines(parsed_lines).write.parquet(
                    filesystem.join(staging_path, "quarantine")
                )
                files.write.parquet(filesystem.join(staging_path, "files"))
        return metrics["new"]

    def _loads(self) -> list[str]:
        names = filesystem.list_names(self._spark, self._path)
        return [name for name in names if name.startswith("load-")]

    def _read(self, table_name: str, schema: str) -> DataFrame:
        folders = [
            filesystem.join(self._path, load, table_name) for load in self._loads()
        ]
        return read_folders(self._spark, folders, schema)
