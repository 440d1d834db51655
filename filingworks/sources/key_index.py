"""A hash index for looking up a small load's keys in a large load without a full scan.

The index is a narrow projection of the load, sorted by key hash. Each file covers an equal hash
range, and each row group holds a few thousand rows. A point lookup therefore reads one footer and
one row group, regardless of the load's size. A bulk lookup takes at most one pass, and stored keys
are never shuffled.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from filingworks.shipping import register_pickle_by_value
from filingworks.sources.files import to_arrow_uri

register_pickle_by_value(__name__)

_ROW_GROUP_SIZE = 4096
_ROWS_PER_FILE = 64 * _ROW_GROUP_SIZE


def _hash(key: Sequence[str | Column]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 1).alias("_hash")


def _hash_range_id(n_ranges: int) -> Column:
    """Map the 63-bit ``_hash`` column to one of ``n_ranges`` equal-width ranges."""
    return F.expr(f"int(((_hash >> 32) * {n_ranges:d}) >> 31)")


def write_index(df: DataFrame, key: Sequence[str], load_folder: str) -> int:
    """Write ``df``, a load's indexed columns, as an index under ``load_folder`` and return the number of files."""
    if not (n_files := ceil(df.count() / _ROWS_PER_FILE)):
        return 0
    index_df = df.select(_hash(key), "*").withColumn("file_no", _hash_range_id(n_files))
    writer = (
        index_df.repartitionById(n_files, "file_no")
        .sortWithinPartitions("file_no", "_hash")
        .write
    )
    writer.option("parquet.block.row.count.limit", _ROW_GROUP_SIZE).parquet(
        f"{load_folder}/_index", None, "file_no"
    )
    return n_files


def _open(filesystem: pyarrow.fs.FileSystem, path: str) -> pa.NativeFile:
    return filesystem.open_input_file(path)


def _read_matching_rows(file: pa.NativeFile, hashes: np.ndarray) -> pa.Table:
    """Read the index rows matching ``hashes``, which must be sorted, pruning row groups by min/max statistics."""
    index = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
    hash_stats = (
        index.metadata.row_group(row_group).column(0).statistics
        for row_group in range(index.num_row_groups)
    )
    spans = (
        (hashes.searchsorted(stats.min), hashes.searchsorted(stats.max, "right"))
        for stats in hash_stats
    )
    row_groups = [
        row_group for row_group, (start, stop) in enumerate(spans) if start < stop
    ]
    table = index.read_row_groups(row_groups, use_threads=False)
    return table.filter(pc.is_in(table["_hash"], pa.array(hashes)))


def _probe_index(
    address: str,
    loads: Mapping[str, int],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = pyarrow.fs.FileSystem.from_uri(address)
    for batch in batches:
        hashes = batch["_hash"].to_numpy()
        for load_name, n_files in loads.items():
            file_nos, offsets = np.unique(
                ((hashes >> 32) * n_files) >> 31, return_index=True
            )
            for file_no, lookup_hashes in zip(file_nos, np.split(hashes, offsets[1:])):
                selector = pyarrow.fs.FileSelector(
                    f"{root}/{load_name}/_index/file_no={file_no}"
                )
                for path in (
                    entry.path
                    for entry in filesystem.get_file_info(selector)
                    if entry.extension == "parquet"
                ):
                    with _open(filesystem, path) as file:
                        matches = _read_matching_rows(file, lookup_hashes)
                    matches = matches.append_column(
                        "load", pa.repeat(load_name, len(matches))
                    )
                    yield from matches.select(schema.names).cast(schema).to_batches()


def lookup_keys(
    keys_df: DataFrame, location: str, loads: Mapping[str, int], schema: StructType
) -> DataFrame:
    """Return the index rows whose hash matches a key in ``keys_df``, with a ``load`` column naming their load.

    ``loads`` maps each load under ``location`` to its number of index files.
    """
    spark = keys_df.sparkSession
    output_schema = StructType(
        [*schema, StructField("load", StringType())]
    ).toNullable()
    n_tasks = spark.sparkContext.defaultParallelism
    hashes_df = (
        keys_df.select(_hash(keys_df.columns))
        .distinct()
        .repartitionById(n_tasks, _hash_range_id(n_tasks))
    )
    probe = partial(
        _probe_index,
        to_arrow_uri(spark, location),
        dict(loads),
        to_arrow_schema(output_schema),
    )
    return hashes_df.sortWithinPartitions("_hash").mapInArrow(probe, output_schema)
