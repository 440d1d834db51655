"""Validate and decompress zip archives on the executors, the only load step Spark cannot do natively.

An archive is either a binary ``zip_bytes`` value or the file at ``place`` in ``zip_folder``. Files are read
through the zip central directory, so only the required members are fetched, regardless of file size.
Members are streamed rather than loaded into memory. Their text is passed to Spark in small blocks of
complete lines, and Spark does all the splitting and casting.
"""

import hashlib
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import batched
from typing import IO, BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from filingworks.shipping import register_pickle_by_value
from filingworks.sources.files import open_ranged

register_pickle_by_value(__name__)

# Required members of a quarterly archive.
TRANSACTION_MEMBER = "NONDERIV_TRANS.tsv"
SUBMISSION_MEMBER = "SUBMISSION.tsv"
OWNER_MEMBER = "REPORTINGOWNER.tsv"
MEMBERS = (TRANSACTION_MEMBER, SUBMISSION_MEMBER, OWNER_MEMBER)

STATUS_VALID = "sound"

# Small enough that a Parquet reader batch of 4,096 blocks fits in a task's memory.
_BLOCK_CHARS = 16 * 1024
_ROWS_PER_BATCH = 512
_BLOCK_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "member_name": pa.string(),
        "header": pa.string(),
        "first_line_no": pa.int64(),
        "text": pa.string(),
    }
)
_VALIDATION_SCHEMA = pa.schema(
    {
        "status": pa.string(),
        "headers": pa.list_(pa.string()),
        "n_bytes": pa.int64(),
        "digest": pa.string(),
    }
)

# Exceptions raised by the zip reader and its decompressors on corrupt, encrypted or unsupported input.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _open_text(archive: zipfile.ZipFile, member: str) -> IO[str]:
    """Open a member as UTF-8 text, normalising CRLF and CR line endings to LF."""
    return io.TextIOWrapper(archive.open(member), encoding="utf-8", newline=None)


def _drain_stream(stream: IO) -> None:
    with stream:
        while stream.read(1 << 20):
            pass


def _open_validated_archive(file: BinaryIO) -> tuple[str, zipfile.ZipFile | None]:
    """Return the validation status and the open archive, which is ``None`` if validation fails."""
    try:
        archive = zipfile.ZipFile(file)
    except _ZIP_ERRORS:
        return "not_zip", None
    if not set(MEMBERS) <= set(archive.namelist()):
        return "missing_member", None
    try:
        try:
            for member in MEMBERS:
                _drain_stream(_open_text(archive, member))
        except UnicodeDecodeError:
            # Corruption often surfaces as a decode error and takes precedence, so check the raw bytes too.
            for member in MEMBERS:
                _drain_stream(archive.open(member))
            return "bad_encoding", None
    except _ZIP_ERRORS:
        return "damaged_member", None
    return STATUS_VALID, archive


def _read_member_blocks(
    archive: zipfile.ZipFile, member: str
) -> Iterator[tuple[str | None, int, str | None]]:
    """Yield each block's header, first line number and text, or one block with null text if there are no data lines."""
    with _open_text(archive, member) as stream:
        first_line = stream.readline()
        header = first_line.removesuffix("\n") if first_line else None
        line_no = 1
        while block := stream.read(_BLOCK_CHARS) + stream.readline():
            text = block.removesuffix("\n")
            yield header, line_no, text
            line_no += text.count("\n") + 1
        if line_no == 1:
            yield header, line_no, None


def _read_archive_blocks(members: Sequence[str], file: BinaryIO) -> Iterator[tuple]:
    status, archive = _open_validated_archive(file)
    if archive is None:
        yield status, None, None, None, None
    else:
        yield from (
            (status, member, *block)
            for member in members
            for block in _read_member_blocks(archive, member)
        )


def _inspect_archive(with_digest: bool, file: BinaryIO) -> Iterator[tuple]:
    digest = hashlib.file_digest(file, "sha256").hexdigest() if with_digest else None
    status, archive = _open_validated_archive(file)
    headers = (
        [next(_read_member_blocks(archive, member))[0] for member in MEMBERS]
        if archive
        else None
    )
    yield status, headers, file.seek(0, io.SEEK_END), digest


def _flat_map_archives(
    archives: DataFrame,
    read_archive: Callable[[BinaryIO], Iterable[tuple]],
    result_schema: pa.Schema,
) -> DataFrame:
    """Apply ``read_archive`` to each archive, prefixing every result row with the archive's metadata columns."""
    metadata_schema = StructType(
        [
            field
            for field in archives.schema
            if field.name not in ("zip_bytes", "zip_folder")
        ]
    )
    output_schema = StructType([*metadata_schema, *from_arrow_schema(result_schema)])

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(pyarrow.fs.FileSystem.from_uri)

        def iter_results(batch: pa.RecordBatch) -> Iterator[tuple]:
            for row_index in range(len(batch)):
                if "zip_bytes" in batch.column_names:
                    file = io.BytesIO(batch["zip_bytes"][row_index].as_py() or b"")
                else:
                    filesystem, root = get_filesystem(
                        batch["zip_folder"][row_index].as_py()
                    )
                    file = open_ranged(
                        filesystem, f"{root}/{batch['place'][row_index].as_py()}"
                    )
                with file:
                    yield from ((row_index, *result) for result in read_archive(file))

        for batch in batches:
            for chunk in batched(iter_results(batch), _ROWS_PER_BATCH):
                row_indices, *result_columns = zip(*chunk)
                result_arrays = [
                    pa.array(column, data_type)
                    for column, data_type in zip(result_columns, result_schema.types)
                ]
                yield pa.record_batch(
                    [
                        *batch.select(metadata_schema.names)
                        .take(list(row_indices))
                        .columns,
                        *result_arrays,
                    ],
                    names=output_schema.names,
                )

    return archives.mapInArrow(read_batches, output_schema)


def unpack_archives(archives: DataFrame, members: Sequence[str] = MEMBERS) -> DataFrame:
    """Replace archive content with line blocks: ``status``, ``member_name``, ``header``, ``first_line_no``, ``text``.

    Each archive is fully validated before any text is emitted. An invalid archive produces a single
    row with a status and null block columns. Only decompression is limited to one task per archive: the
    blocks are then rebalanced, so the much more expensive parsing is not skewed by the largest archive.
    """
    return _flat_map_archives(
        archives, partial(_read_archive_blocks, members), _BLOCK_SCHEMA
    ).hint("rebalance")


def inspect_archives(archives: DataFrame, with_digest: bool = False) -> DataFrame:
    """Replace archive content with ``status``, ``n_bytes`` and, if valid, the ``headers`` of ``MEMBERS`` in order.

    The status is the first match among ``not_zip``, ``missing_member``, ``damaged_member``, ``bad_encoding``
    and ``sound``. The SHA-256 ``digest`` requires reading the whole file, so it is null unless ``with_digest`` is set.
    """
    return _flat_map_archives(
        archives, partial(_inspect_archive, with_digest), _VALIDATION_SCHEMA
    )
