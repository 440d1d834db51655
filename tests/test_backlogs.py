"""Tests for large landing directories, archives and backlogs: paginated listing, range reads and batched loads."""

import io
import os
import random
import tracemalloc
import uuid
import zipfile
from unittest.mock import Mock

import pyarrow as pa
import pytest

from filingworks.cli import run_command
from filingworks.sources import files, unzip
from filingworks.sources.files import StorageReadError, is_arrow_accessible, list_files
from filingworks.sources.stored import StoredTable
from filingworks.streaming.ingest import ingest_job
from tests.builders import build_complete_archive, trade
from tests.test_folder_loads import write_landing_file, shares


def corrupt_file(path):
    """Overwrite a file with zeros, preserving its size and timestamps."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_flat_directory_listing_is_paginated_with_bounded_memory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_ENTRIES_PER_PAGE", 100)
    for i in range(20_000):
        (tmp_path / f"{i:0100}.zip").touch()
    tracemalloc.start()
    page_sizes = list(
        map(
            len,
            files._list_folders(
                tmp_path.as_uri(), [""], iter([pa.record_batch({"within": [""]})])
            ),
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert page_sizes == [100] * 200 and peak_bytes < 20_000 * 100 / 5

    partition_counts = (
        list_files(spark, str(tmp_path))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_counts.selectExpr("count(*)", "sum(count)").first() == (
        spark.sparkContext.defaultParallelism,
        20_000,
    )


@pytest.fixture
def only_for_spark(spark, tmp_path):
    """Mount ``tmp_path`` on Hadoop ViewFs, which Arrow cannot open, and return its URI."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mount", tmp_path.as_uri()
    )
    assert not is_arrow_accessible(spark, f"viewfs://{mount_table}/mount")
    return f"viewfs://{mount_table}/mount"


def test_arrow_and_hadoop_listings_filter_by_prefix(spark, tmp_path, only_for_spark):
    expected_paths = [
        "2025/07/01/a",
        "2025/07/02/b",
        "2025/071",
        "new-1",
        "new-2/deep/c",
    ]
    for relative_path in (
        *expected_paths,
        "2025/06/30/x",
        "2024/07/x",
        "old",
        "2025/07/_hidden/x",
    ):
        write_landing_file(
            tmp_path, relative_path, b"" if "a" in relative_path else b"12", 1.5
        )
    arrow_listing, hadoop_listing = (
        sorted(list_files(spark, directory, ["2025/07", "new"]).collect())
        for directory in (str(tmp_path), only_for_spark)
    )
    assert [
        row.place for row in arrow_listing
    ] == expected_paths and arrow_listing == hadoop_listing


@pytest.fixture
def backlog(tmp_path):
    """Write four archives with overlapping filings whose IDs, names and mtimes do not follow arrival order."""
    arrivals = [(9, 100, "AB"), (2, 200, "BC"), (3, 200, ""), (10, 200, "CAD")]
    for i, (archive_id, landed_at, filings) in enumerate(arrivals):
        content = (
            build_complete_archive(
                *(trade(filing, str(archive_id)) for filing in filings)
            )
            if filings
            else b"cut off"
        )
        write_landing_file(
            tmp_path / "landing", f"{archive_id}@2025q1@{landed_at}@x.zip", content, -i
        )
    return tmp_path / "landing"


def assert_backlog_is_loaded(report):
    assert shares(report.table.read()) == [("A", 9), ("B", 9), ("C", 2), ("D", 10)]
    assert report.rejects.read().select("archive_id", "reason").collect() == [
        (3, "not_zip")
    ]
    load_stats = report.register.read().select("archive_id", "n_added", "dollars_added")
    assert sorted(load_stats.collect()) == [
        (2, 1, 20),
        (3, 0, 0),
        (9, 2, 180),
        (10, 1, 100),
    ]


FILINGS_BY_QUARTER = {"2024q3": "AB", "2024q4": "BC", "2025q1": "ACD"}
EXPECTED_BACKFILL_ROWS = [("A", 3), ("B", 3), ("C", 4), ("D", 1)]


def build_quarter_archive(quarter):
    return build_complete_archive(
        *(trade(filing, quarter[-1]) for filing in FILINGS_BY_QUARTER[quarter])
    )


@pytest.mark.parametrize("command", ["backfill", "legacy-report", "report"])
def test_refetching_corrupt_archive_loads_it_and_clears_rejection(
    spark, tmp_path, command
):
    content = build_complete_archive(trade("A", "1"))
    table_path = f"{tmp_path}/table"
    write_landing_file(
        tmp_path / "zips", "8@2025q1@100@2025q1_form345.zip", b"never mended", 0
    )
    for attempt, download in enumerate((bytes(len(content)), content)):
        write_landing_file(
            tmp_path / "zips", "7@2025q1@100@2025q1_form345.zip", download, attempt
        )
        csv_args = (
            [] if command == "backfill" else ["--csv", f"{tmp_path}/csv{attempt}"]
        )
        run_command(
            spark,
            [
                command,
                "--archives",
                f"{tmp_path}/zips",
                "--table",
                table_path,
                *csv_args,
            ],
        )
    assert shares(StoredTable.open(spark, table_path).read()) == [("A", 1)]
    assert StoredTable.open(spark, f"{table_path}_rejects").read().select(
        "archive_id"
    ).collect() == [(8,)]


def collect_numbered_filings(report_df):
    return sorted(
        report_df.select("report_pos", "accession_number", "trans_shares").collect()
    )


class SparseFile(io.FileIO):
    """File that saves disk space by leaving holes for writes of 1 MiB or more, which are assumed to be all zeros."""

    def write(self, data):
        if len(data) < 1 << 20:
            return super().write(data)
        self.seek(len(data), os.SEEK_CUR)
        return len(data)


def test_storage_error_fails_task_instead_of_rejecting_archive():
    failing_file = Mock(
        size=lambda: 1000, read_at=Mock(side_effect=OSError("connection reset"))
    )
    with pytest.raises(StorageReadError):
        list(
            unzip._read_archive_blocks(
                unzip.MEMBERS,
                files.open_ranged(Mock(open_input_file=lambda _: failing_file), ""),
            )
        )
