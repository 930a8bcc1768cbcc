"""File operations on any filesystem available through the session's Hadoop configuration."""

import re
import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([folder.rstrip("/"), *names])


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its fully qualified parent folder and its base name."""
    fs, hadoop_path = _resolve_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    if hadoop_path.isRoot():
        raise ValueError(f"{path} is the root of its storage; name a folder inside it")
    return hadoop_path.getParent().toString(), hadoop_path.getName()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, destination_path = _resolve_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(fs.makeQualified(destination_path).getParent())
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


class TemporaryFolder:
    """A uniquely named temporary folder at ``path``, under the given parent.

    These are the only folders that this package deletes. As a context manager, it returns the
    path on entry and deletes anything remaining there on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = join(parent, prefix + uuid.uuid4().hex)
        self._storage, self._target = _resolve_path(spark, self.path)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._storage.delete(self._target, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._storage.mkdirs(self._target)
        self._storage.deleteOnExit(self._target)
