"""List, read and write individual files on the executors.

Spark's built-in file sources collect the file listing on the driver, skip empty files and can only read
binary files in full. These functions avoid those limits by using Arrow filesystems, which support shared
disks, HDFS, S3, Google Cloud Storage and Azure. The ``place`` column is a file's path relative to the folder.
"""

import io
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from filingworks.scratch import materialize_with_metrics, new_scratch_path
from filingworks.shipping import register_pickle_by_value
from filingworks.sources.folders import (
    to_qualified_uri,
    is_folder,
    ensure_folder,
    iter_folder_entries,
)

register_pickle_by_value(__name__)

ALL_PREFIXES = ("",)
# File and folder names that Spark treats as hidden and ignores.
HIDDEN_NAME_PATTERN = r"\.[^/]*|_[^/=]*"

_ARROW_SCHEMES = ("hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
_FILE_ARROW_SCHEMA = pa.schema(
    {
        "place": pa.string(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
_ENTRY_ARROW_SCHEMA = _FILE_ARROW_SCHEMA.append(pa.field("is_folder", pa.bool_()))
FILES_SCHEMA = from_arrow_schema(_FILE_ARROW_SCHEMA)

_ENTRIES_PER_PAGE = 10_000
_BYTES_PER_READ = 1 << 20

_STORE_REACHABILITY_CACHE: dict[tuple[str, str], bool] = {("file", ""): True}


class StorageReadError(Exception):
    """A read from storage failed. This does not imply a corrupt file, so the task should fail and be retried."""


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a folder path to an Arrow-compatible URI."""
    return quote(
        re.sub(r"^s3[an]:", "s3:", to_qualified_uri(spark, folder)), safe=":/@"
    )


def _probe_store(address: str, _: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    try:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(address)
        filesystem.get_file_info(root)
    except (OSError, pa.ArrowException):
        return
    yield pa.record_batch({"answers": [True]})


def is_arrow_accessible(spark: SparkSession, folder: str) -> bool:
    """Return whether Arrow can access the folder's store directly. Each store is probed once, from an executor."""
    address = to_arrow_uri(spark, folder)
    store_key = urlsplit(address)[:2]
    if store_key not in _STORE_REACHABILITY_CACHE:
        probe_df = spark.range(1, numPartitions=1).mapInArrow(
            partial(_probe_store, address), "answers boolean"
        )
        _STORE_REACHABILITY_CACHE[store_key] = store_key[0] in _ARROW_SCHEMES and bool(
            probe_df.collect()
        )
    return _STORE_REACHABILITY_CACHE[store_key]


def _should_include_entry(prefixes: Sequence[str], entry: tuple) -> bool:
    """Return whether an entry is visible to Spark and either matches a prefix or is an ancestor folder of one."""
    rel_path, *_, is_subfolder = entry
    if re.search(rf"(^|/)({HIDDEN_NAME_PATTERN})\Z", rel_path):
        return False
    return any(
        rel_path.startswith(prefix)
        or (is_subfolder and prefix.startswith(f"{rel_path}/"))
        for prefix in prefixes
    )


def _nanos_to_micros(nanoseconds: int | None) -> int:
    """Convert to microseconds, truncated to Hadoop's millisecond precision so Arrow and Hadoop listings agree."""
    return (nanoseconds or 0) // 10**6 * 1000


def _get_size_and_mtime(info: pyarrow.fs.FileInfo) -> tuple[int | None, int]:
    return info.size, _nanos_to_micros(info.mtime_ns)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(map(list, zip(*page))), schema)
        for page in batched(rows, _ENTRIES_PER_PAGE)
    )


def _list_folders(
    address: str, prefixes: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List each folder's direct children. On a local filesystem, stream the names and defer file size lookups."""
    filesystem, root = pyarrow.fs.FileSystem.from_uri(address)

    def iter_entries(parent: str) -> Iterator[tuple]:
        if isinstance(filesystem, pyarrow.fs.LocalFileSystem):
            with os.scandir(f"{root}/{parent}") as dir_entries:
                for entry in dir_entries:
                    folder_mtime = (
                        _nanos_to_micros(entry.stat().st_mtime_ns)
                        if entry.is_dir()
                        else None
                    )
                    yield parent + entry.name, None, folder_mtime, entry.is_dir()
        else:
            for info in filesystem.get_file_info(
                pyarrow.fs.FileSelector(f"{root}/{parent}", allow_not_found=True)
            ):
                yield parent + info.base_name, *_get_size_and_mtime(
                    info
                ), not info.is_file

    folders = (parent for batch in batches for parent in batch["within"].to_pylist())
    return _to_record_batches(
        (
            entry
            for parent in folders
            for entry in iter_entries(parent)
            if _should_include_entry(prefixes, entry)
        ),
        _ENTRY_ARROW_SCHEMA,
    )


def _stat_entries(
    address: str, are_folders: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch metadata for files or folders with a null ``length``, dropping any that no longer exist."""
    expected_type = (
        pyarrow.fs.FileType.Directory if are_folders else pyarrow.fs.FileType.File
    )
    filesystem, root = pyarrow.fs.FileSystem.from_uri(address)
    for batch in batches:
        yield batch.filter(batch["length"].is_valid()).cast(_FILE_ARROW_SCHEMA)
        rel_paths = batch["place"].filter(batch["length"].is_null()).to_pylist()
        infos = zip(
            rel_paths,
            filesystem.get_file_info(
                [f"{root}/{rel_path}".rstrip("/") for rel_path in rel_paths]
            ),
        )
        yield from _to_record_batches(
            (
                (rel_path, *_get_size_and_mtime(info))
                for rel_path, info in infos
                if info.type == expected_type
            ),
            _FILE_ARROW_SCHEMA,
        )


def _list_with_hadoop(
    spark: SparkSession, folder: str, prefixes: Sequence[str]
) -> DataFrame:
    def iter_files(parent: str) -> Iterator[tuple]:
        for name, *metadata, is_subfolder in iter_folder_entries(
            spark, f"{folder}/{parent}"
        ):
            if _should_include_entry(prefixes, (parent + name, is_subfolder)):
                yield from (
                    iter_files(f"{parent}{name}/")
                    if is_subfolder
                    else [(parent + name, *metadata)]
                )

    listing_path = ensure_folder(spark, new_scratch_path(spark, "listing"))
    for batch in _to_record_batches(iter_files(""), _FILE_ARROW_SCHEMA):
        spark.createDataFrame(pa.table(batch), FILES_SCHEMA).write.mode(
            "append"
        ).parquet(listing_path)
    return spark.read.schema(FILES_SCHEMA).parquet(listing_path)


def list_files(
    spark: SparkSession, folder: str, prefixes: Sequence[str] = ALL_PREFIXES
) -> DataFrame:
    """Recursively list files as ``place``, ``length`` and ``modified_at``, excluding those Spark treats as hidden.

    Only relative paths starting with one of ``prefixes`` are scanned. The traversal is breadth-first: each
    level's subfolders are distributed across tasks, which emit entries in batches. On a shared disk, even a
    flat folder is never held fully in memory, and size and mtime lookups are spread over all tasks. Other
    stores return one full subfolder listing at a time. If Arrow cannot access the store, this falls back to
    a paginated Hadoop listing on the driver.
    """
    if not is_folder(spark, folder):
        return spark.createDataFrame([], FILES_SCHEMA).limit(0)
    if not is_arrow_accessible(spark, folder):
        return _list_with_hadoop(spark, folder, prefixes)
    return walk_folders(spark.sql("SELECT '' AS within"), folder, prefixes)[0]


def walk_folders(
    roots_df: DataFrame,
    folder: str,
    prefixes: Sequence[str],
    excluded_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Recursively list the subfolders in ``roots_df`` and return the files and nested subfolders found.

    Files follow ``FILES_SCHEMA``. Each subfolder's ``modified_at`` is captured before it is listed.
    The ``within`` column identifies a subfolder by its relative path with a trailing slash, and is empty
    for ``folder`` itself. Subfolders in ``excluded_df`` are traversed only if they are also in ``roots_df``.
    """
    spark = roots_df.sparkSession
    address = to_arrow_uri(spark, folder)
    n_tasks = spark.sparkContext.defaultParallelism
    file_dfs = []
    subfolder_dfs = []
    folders_df = roots_df
    n_folders = 1
    while n_folders:
        partitioned_df = (
            folders_df.repartition(min(n_folders, n_tasks)) if file_dfs else folders_df
        )
        entries_df = partitioned_df.mapInArrow(
            partial(_list_folders, address, prefixes),
            from_arrow_schema(_ENTRY_ARROW_SCHEMA),
        )
        level_df, (n_folders,) = materialize_with_metrics(
            entries_df, n_folders="count_if(is_folder)"
        )
        file_dfs.append(level_df.where("NOT is_folder").drop("is_folder"))
        folders_df = level_df.where("is_folder").selectExpr(
            "concat(place, '/') AS within", "modified_at"
        )
        subfolder_dfs.append(
            folders_df := (
                folders_df
                if excluded_df is None
                else folders_df.join(excluded_df, "within", "left_anti")
            )
        )
    files_df = reduce(DataFrame.union, file_dfs).repartition(n_tasks, "place")
    return files_df.mapInArrow(
        partial(_stat_entries, address, False), FILES_SCHEMA
    ), reduce(DataFrame.union, subfolder_dfs)


def refresh_file_metadata(
    files_df: DataFrame, folder: str, are_folders: bool = False
) -> DataFrame:
    """Refresh the size and mtime of ``FILES_SCHEMA`` rows and drop deleted files. No-op without Arrow access."""
    if not is_arrow_accessible(files_df.sparkSession, folder):
        return files_df
    paths_df = files_df.selectExpr(
        "place", "bigint(NULL) AS length", "timestamp(NULL) AS modified_at"
    )
    return paths_df.mapInArrow(
        partial(
            _stat_entries, to_arrow_uri(files_df.sparkSession, folder), are_folders
        ),
        FILES_SCHEMA,
    )


class _RangedFile(io.RawIOBase):
    """A seekable file wrapper that fetches only the requested byte ranges from storage."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        self.size = file.size()
        self.position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = os.SEEK_SET) -> int:
        if (position := offset + (0, self.position, self.size)[whence]) < 0:
            raise OSError("cannot seek before the start of a file")
        self.position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        length = min(len(buffer), self.size - self.position)
        try:
            data = self.file.read_at(length, self.position) if length > 0 else b""
        except OSError as error:
            raise StorageReadError(error) from error
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)

    def close(self) -> None:
        self.file.close()
        super().close()


def open_ranged(filesystem: pyarrow.fs.FileSystem, path: str) -> io.BufferedReader:
    """Open a file of any size for random access. Failed storage reads raise :class:`StorageReadError`."""
    return io.BufferedReader(
        _RangedFile(filesystem.open_input_file(path)), _BYTES_PER_READ
    )


def make_file_opener(
    spark: SparkSession, folder: str
) -> Callable[[str], io.BufferedReader]:
    """Return a function that tasks can use to open a file by relative path; see :func:`open_ranged`."""
    address = to_arrow_uri(spark, folder)

    def open_file(rel_path: str) -> io.BufferedReader:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(address)
        return open_ranged(filesystem, f"{root}/{rel_path}")

    return open_file


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to the file named by its ``place`` column.

    Each file is written under a temporary name and renamed when complete, so concurrent reads and task retries are safe.
    """
    address = to_arrow_uri(
        files_df.sparkSession, ensure_folder(files_df.sparkSession, folder)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(address)
        for batch in batches:
            for rel_path, content in zip(batch["place"].to_pylist(), batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{rel_path}")
            yield batch.select(["place"])

    files_df.select("place", "content").mapInArrow(
        write_partition, "place string"
    ).write.format("noop").mode("append").save()
