"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system."""
    return _resolve(spark, path)[0].getUri().getScheme() == "file"


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of a folder's entries; none if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist."""
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


class OwnedFolder:
    """A folder that does not exist until this run makes it. Nothing else is ever removed."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def make_temporary(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> OwnedFolder | None:
    """Call ``write_fn`` on a hidden staging path, then atomically rename that path to ``folder``.

    Return None without calling ``write_fn`` if the folder already exists.
    """
    try:
        owned_folder = OwnedFolder(spark, folder)
    except FileExistsError:
        return None
    staging_path = f"{folder.rpartition('/')[0]}/_writing-{uuid.uuid4().hex}"
    write_fn(staging_path)
    rename(spark, staging_path, folder)
    return owned_folder


def read_or_create_text(spark: SparkSession, path: str, text: str) -> str:
    """Read a small text file, first creating it with ``text`` if it does not exist."""
    write_once(spark, path, lambda staging_path: write_text(spark, staging_path, text))
    return read_text(spark, path)
