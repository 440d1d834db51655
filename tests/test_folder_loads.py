"""Tests for loading and staging a directory with late-arriving, corrupt, refetched or moved files."""

import os
import shutil
from pathlib import Path
from unittest.mock import Mock, call

import pytest

from filingworks.cli import run_command
from filingworks.plans.ledger import ledger_from
from filingworks.plans.staging import stage_archives
from filingworks.sources.files import list_files
from tests.builders import build_complete_archive, trade, write_tables


def write_landing_file(directory, relative_path, content, mtime_offset):
    """Write a file and set its modification time to ``mtime_offset`` seconds after a fixed base timestamp."""
    path = Path(directory) / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (1_750_000_000 + mtime_offset,) * 2)


def shares(df):
    return sorted(df.select("accession_number", "trans_shares").collect())


def list_parquet_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def test_list_files_is_recursive_and_skips_hidden_files(spark, tmp_path):
    for relative_path in (
        "a b%20.zip",
        "x/y/z/deep",
        "_x=1/kept",
        ".hidden",
        "_temporary/part",
        "x/.crc",
    ):
        write_landing_file(
            tmp_path / "down loads",
            relative_path,
            b"" if "deep" in relative_path else b"12",
            5,
        )
    listing = list_files(spark, f"{tmp_path}/down loads/").selectExpr(
        "place", "length", "bigint(modified_at) % 10"
    )
    assert sorted(listing.collect()) == [
        ("_x=1/kept", 2, 5),
        ("a b%20.zip", 2, 5),
        ("x/y/z/deep", 0, 5),
    ]
    assert list_files(spark, f"{tmp_path}/absent").collect() == []


def test_continuous_ingest_polls_at_configured_interval(spark, tmp_path, monkeypatch):
    (tmp_path / "landing").mkdir()
    mock_time = Mock(sleep=Mock(side_effect=[None, InterruptedError]))
    monkeypatch.setattr("filingworks.streaming.ingest.time", mock_time)
    with pytest.raises(InterruptedError):
        run_command(
            spark,
            [
                "ingest",
                "--archives",
                f"{tmp_path}/landing",
                "--table",
                f"{tmp_path}/t",
                "--every",
                "2 minutes",
            ],
        )
    assert mock_time.sleep.call_args_list == [call(120)] * 2


def test_staging_reprocesses_corrupt_archive_after_refetch(spark, tmp_path):
    valid_archive = build_complete_archive(trade("A", "1"))
    for mtime_offset, content in enumerate([bytes(len(valid_archive)), valid_archive]):
        write_landing_file(
            tmp_path / "zips", "2025q1_form345.zip", content, mtime_offset
        )
        rejects = stage_archives(
            spark, f"{tmp_path}/zips", f"{tmp_path}/raw"
        ).rejects.read()
        assert [row.reason for row in rejects.collect()] == (
            [] if content is valid_archive else ["not_zip"]
        )
    assert shares(ledger_from(spark, f"{tmp_path}/raw")) == [("A", 1)]


def test_staging_raises_if_target_contains_other_raw_tables(spark, tmp_path):
    with pytest.raises(FileExistsError):
        stage_archives(spark, f"{tmp_path}/zips", write_tables(tmp_path / "raw"))
