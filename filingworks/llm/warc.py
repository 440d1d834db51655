"""Read web archives (WARC, ISO 28500) into a DataFrame of records."""

import io
import re
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filingworks.functions.expressions import with_sql_columns
from filingworks.operators.keyed import repartition_by_key
from filingworks.sources.files import make_file_opener, is_arrow_accessible, list_files
from filingworks.sources.folders import to_qualified_uri, is_folder

_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "warc_type": "warc-type",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
    "truncated": "warc-truncated",
}
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_no": pa.int64(),
        **dict.fromkeys(_WARC_HEADER_BY_COLUMN, pa.string()),
        "http_status": pa.int32(),
        "http_headers": pa.list_(
            pa.struct({"name": pa.string(), "value": pa.string()})
        ),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_CHUNK_BYTES = 64 << 10
_RECORD_START = b"WARC/"
_RECORD_TERMINATORS = (b"\r\n\r\n", b"\n\n")
_GZIP_OR_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + rb"|\nWARC/")
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\n]*")
_BLANK_LINE = re.compile(rb"\n\r?\n|\Z")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class _GzipMemberReader(io.RawIOBase):
    """Raw stream that decompresses a multi-member gzip file. Crawlers write one member per record.

    A member's final chunk is returned only after its checksum is verified. A corrupt member raises
    ``zlib.error`` once, and the next read starts at the following member. Before a member that starts
    a record, the stream reports EOF until :meth:`go_on` is called, so reads never cross into the next record.
    """

    def __init__(self, file: BinaryIO):
        self.file = file
        self.pending = b""
        self.member = None
        self.next_record = io.BytesIO()
        self.is_paused = False

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if self.is_paused:
            return 0
        if length := self.next_record.readinto(buffer):
            return length
        at_member_start = self.member is None
        try:
            data = self._inflate(len(buffer))
        except zlib.error:
            self._skip_to_next_member()
            raise
        if at_member_start and data.startswith(_RECORD_START):
            self.next_record, self.is_paused = io.BytesIO(data), True
            return 0
        buffer[: len(data)] = data
        return len(data)

    def go_on(self) -> bool:
        """Resume reading after a pause at a record boundary. Return False at the actual end of the file."""
        was_paused, self.is_paused = self.is_paused, False
        return was_paused

    def _inflate(self, limit: int) -> bytearray:
        data = bytearray()
        while len(data) < limit and (self.member or not data):
            self.pending = self.pending or self.file.read(_GZIP_CHUNK_BYTES)
            if not (self.pending or self.member):
                break
            self.member = self.member or zlib.decompressobj(16 + zlib.MAX_WBITS)
            data += (chunk := self.member.decompress(self.pending, limit - len(data)))
            if self.member.eof:
                self.member, self.pending = None, self.member.unused_data.lstrip(b"\0")
            elif chunk or self.pending:
                self.pending = self.member.unconsumed_tail
            else:
                raise zlib.error("the file ends within a member")
        return data

    def _skip_to_next_member(self) -> None:
        remaining = self.pending[1:]
        while _GZIP_MAGIC not in remaining and (
            chunk := self.file.read(_GZIP_CHUNK_BYTES)
        ):
            remaining = remaining[-len(_GZIP_MAGIC) :] + chunk
        _, magic, after_magic = remaining.partition(_GZIP_MAGIC)
        self.member, self.pending = None, magic + after_magic


class _PushbackStream:
    """Stream wrapper that lets bytes be pushed back and read again."""

    def __init__(self, stream: BinaryIO):
        self.stream = stream
        self.given_back = io.BytesIO()

    def give_back(self, data: bytes) -> None:
        self.given_back = io.BytesIO(data + self.given_back.read())

    def read(self, limit: int) -> bytes:
        return self.given_back.read(limit) or self.stream.read(limit)

    def readline(self, limit: int = _BATCH_BYTES) -> bytes:
        line = self.given_back.readline(limit)
        return (
            line
            if line.endswith(b"\n")
            else line + self.stream.readline(limit - len(line))
        )


def _parse_header_fields(raw: bytes, encoding: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in _HEADER_CONTINUATION.sub(
            " ", raw.decode(encoding, "replace")
        ).split("\n")
    )
    return [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in lines if colon
    ]


def _parse_http_message(block: bytes) -> dict:
    if not (status := _STATUS_LINE.match(block)):
        return {}
    separator = _BLANK_LINE.search(block, status.end())
    headers = _parse_header_fields(block[status.end() : separator.start()], "latin-1")
    return {
        "http_status": int(status[1]),
        "http_headers": headers,
        "payload": block[separator.end() :],
    }


def _read_up_to(stream: _PushbackStream, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _read_record(stream: _PushbackStream) -> dict:
    """Read one record from a stream positioned just after the record's version line."""
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    fields = {
        name.lower(): value
        for name, value in _parse_header_fields(b"".join(header_lines), "utf-8")
    }
    record = {
        column: fields.get(name) for column, name in _WARC_HEADER_BY_COLUMN.items()
    }
    if not re.fullmatch("[0-9]{1,18}", length := fields.get("content-length", "")):
        return record | {"error": "no_length"}
    block = _read_up_to(stream, int(length))
    record |= {"payload": block, "error": None}
    if (
        terminator := stream.readline(2) + stream.readline(2)
    ) not in _RECORD_TERMINATORS:
        # An overstated Content-Length may have consumed later records, so push the bytes back to rescan them.
        stream.give_back(block + terminator)
        block, next_record_marker, _ = block.partition(b"\r\n\r\n" + _RECORD_START)
        record |= {
            "payload": block,
            "error": "wrong_length" if next_record_marker or terminator else "cut_off",
        }
    return (
        record | _parse_http_message(block)
        if record["warc_type"] in ("response", "revisit")
        else record
    )


def _is_gzipped(file: io.BufferedReader) -> bool:
    """Detect gzip compression, using the first recognisable record if the start of the file is corrupt."""
    window = file.read(2 * _GZIP_CHUNK_BYTES)
    if window.startswith((_GZIP_MAGIC, _RECORD_START)):
        return window.startswith(_GZIP_MAGIC)
    while window:
        for match in _GZIP_OR_RECORD_START.finditer(window):
            with suppress(zlib.error):
                decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
                if (
                    match[0] != _GZIP_MAGIC
                    or decompressor.decompress(window[match.start() :], 5)
                    == _RECORD_START
                ):
                    return match[0] == _GZIP_MAGIC
        window = window[_GZIP_CHUNK_BYTES:] + file.read(_GZIP_CHUNK_BYTES)
    return False


def _iter_records(file: io.BufferedReader) -> Iterator[dict]:
    gzip_reader = _GzipMemberReader(file) if _is_gzipped(file) else None
    file.seek(0)
    # Track the last error so the same corruption is not reported again before the next record.
    stream = _PushbackStream(
        io.BufferedReader(gzip_reader, _BATCH_BYTES) if gzip_reader else file
    )
    last_error = None
    while True:
        try:
            if not (line := stream.readline()) and not (
                gzip_reader and gzip_reader.go_on()
            ):
                return
            if line.startswith(_RECORD_START):
                yield (record := _read_record(stream))
                last_error = record["error"]
            elif line.strip() and not last_error:
                yield {"error": (last_error := "not_a_record")}
        except zlib.error:
            if last_error != "bad_gzip":
                yield {"error": (last_error := "bad_gzip")}


def _open_bytes(content: bytes | None) -> io.BufferedReader:
    return io.BufferedReader(io.BytesIO(content or b""))


def _parse_file_batches(
    open_file: Callable[..., io.BufferedReader], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, source in (pair for batch in batches for pair in zip(*batch.columns)):
        with open_file(source.as_py()) as file:
            for record_no, record in enumerate(_iter_records(file), 1):
                rows.append(record | {"path": path.as_py(), "record_no": record_no})
                buffered_bytes += len(record.get("payload", b"")) + 1024
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _parse_files(
    files_df: DataFrame, open_file: Callable[..., io.BufferedReader]
) -> DataFrame:
    """Parse the records of each file. ``files_df`` has two columns: the path and the argument for ``open_file``."""
    records_df = files_df.mapInArrow(
        partial(_parse_file_batches, open_file), from_arrow_schema(_RECORD_SCHEMA)
    )
    return with_sql_columns(
        records_df,
        warc_date="try_cast(warc_date AS timestamp)",
        target_uri="btrim(target_uri, '<>')",
    )


def parse_warc(files_df: DataFrame) -> DataFrame:
    """Parse plain or gzipped archives, given as ``path`` and ``content`` columns, into one row per record.

    Response and revisit records are split into ``http_status``, ``http_headers`` and the raw ``payload``.
    Corrupt data produces a row with an ``error``, and parsing resumes at the next record or gzip member.
    The error codes are ``not_a_record``, ``no_length``, ``bad_gzip``, ``cut_off`` (the file or member ends
    mid-record) and ``wrong_length`` (the record does not match its Content-Length). Null or empty files
    and an empty DataFrame produce no rows. Missing fields and unparseable dates are null.
    """
    return _parse_files(files_df.select("path", "content"), _open_bytes)


def read_warc(
    spark: SparkSession, location: str, whole_files: bool = False
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory, with the same output as :func:`parse_warc`.

    Tasks stream their files record by record, so there is no file size limit. A single file, a glob
    pattern or a filesystem that Arrow cannot open falls back to Spark's ``binaryFile`` reader, which
    loads each file (up to 2 GiB) into memory. Set ``whole_files`` to force that reader when only
    Spark has the credentials.
    """
    if (
        not whole_files
        and is_arrow_accessible(spark, location)
        and is_folder(spark, location)
    ):
        files_df = list_files(spark, location).where(r"place RLIKE r'\.warc(\.gz)?$'")
        path = F.concat(
            F.lit(to_qualified_uri(spark, location).rstrip("/") + "/"), "place"
        ).alias("path")
        return _parse_files(
            repartition_by_key(files_df, ["place"]).select(path, "place"),
            make_file_opener(spark, location),
        )
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return parse_warc(spark.read.format("binaryFile").options(**options).load(location))
