"""Folder utilities built on the same Hadoop filesystems that Spark uses for reads and writes."""

import re
from collections.abc import Iterator
from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default (maxFileAge), a file stream ignores files over a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

# The placeholder Spark uses in folder names for null or empty partition values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing folder."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.isDirectory(path)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, including the scheme."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def ensure_folder(spark: SparkSession, location: str) -> str:
    """Create the folder if it does not exist and return its fully qualified URI."""
    filesystem, path = resolve_hadoop_path(spark, location)
    filesystem.mkdirs(path)
    return to_qualified_uri(spark, location)


def literal_pattern(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", location)


def _matches(spark: SparkSession, location: str, pattern: str) -> list[JavaObject]:
    filesystem, path = resolve_hadoop_path(
        spark, f"{literal_pattern(location)}/{pattern}"
    )
    return [status.getPath() for status in filesystem.globStatus(path) or ()]


def list_subfolders(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """Return the sorted names of the folders directly under ``location`` that match the glob ``pattern``."""
    return sorted(path.getName() for path in _matches(spark, location, pattern))


def list_completed_subfolders(
    spark: SparkSession, location: str, pattern: str = "*"
) -> list[str]:
    """Like :func:`list_subfolders`, but return only folders that contain a ``_SUCCESS`` marker."""
    return sorted(
        marker.getParent().getName()
        for marker in _matches(spark, location, f"{pattern}/_SUCCESS")
    )


def get_partition_sizes(
    spark: SparkSession, location: str, depth: int
) -> dict[str, int]:
    """Return the size in bytes of each partition ``depth`` levels below ``location``, keyed by relative path."""
    filesystem, root = resolve_hadoop_path(spark, location)
    if not depth:
        return {"": filesystem.getContentSummary(root).getLength()}
    folders = _matches(spark, location, "/".join(["*=*"] * depth))
    return {
        "/".join(str(path).split("/")[-depth:]): filesystem.getContentSummary(
            path
        ).getLength()
        for path in folders
    }


def parse_partition_values(relative_path: str) -> list[str]:
    """Parse a Hive-style partition path into its string values."""
    values = (segment.partition("=")[2] for segment in relative_path.split("/"))
    return [
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    ]


def iter_folder_entries(
    spark: SparkSession, location: str
) -> Iterator[tuple[str, int, int, bool]]:
    """Yield ``(name, length, mtime_micros, is_folder)`` for each entry in a folder, using a paginated listing."""
    filesystem, path = resolve_hadoop_path(spark, location)
    entries = filesystem.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        yield entry.getPath().getName(), entry.getLen(), entry.getModificationTime() * 1000, entry.isDirectory()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    filesystem, path = resolve_hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, path = resolve_hadoop_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, source_folder: str, location: str) -> None:
    """Rename a folder to ``location``. If the target exists, behavior varies by store, but nothing is overwritten."""
    filesystem, path = resolve_hadoop_path(spark, source_folder)
    filesystem.rename(path, resolve_hadoop_path(spark, location)[1])
