"""Test that staging is incremental: a run processes its input archives without reprocessing existing rows."""

import pytest

from filingworks.plans.staging import stage_archives
from filingworks.schemas import ARCHIVES_SCHEMA
from filingworks.sources.stored import StoredTable
from tests.builders import build_archive_row, build_complete_archive, trade


def stage(spark, location, archive_id, *filings):
    archive = build_archive_row(
        archive_id, build_complete_archive(*map(trade, filings))
    )
    return stage_archives(
        spark,
        spark.createDataFrame([archive], ARCHIVES_SCHEMA).coalesce(1),
        str(location),
        n_buckets=2,
    )


def sources(table):
    return sorted(table.read().select("accession_number", "archive_id").collect())


def test_skips_full_reads_and_key_lookups_when_no_filing_changes_archive(
    spark, tmp_path
):
    stage(spark, tmp_path, 1, "A", "B")
    original_read = StoredTable.read
    expensive_reads = []

    def read_spy(table, where="true", near=None, by=(), columns=()):
        if table.location.endswith(".staged") and (near is not None or not columns):
            expensive_reads.append(table.location)
        return original_read(table, where, near, by, columns)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "read", read_spy)
        staging = stage(spark, tmp_path, 2, "B", "C")
    assert expensive_reads == []
    assert all(
        sources(table) == [("A", 1), ("B", 1), ("C", 2)]
        for table in staging.tables.values()
    )
    assert (
        staging.rejects.read().select("archive_id", "reason").collect()
        == [(2, "superseded")] * 3
    )


def test_higher_priority_archive_supersedes_rows_when_broadcast_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("filingworks.plans.staging._MAX_BROADCAST_ROWS", 0)
    stage(spark, tmp_path, 2, "B", "C")
    staging = stage(spark, tmp_path, 1, "A", "B")
    assert all(
        sources(table) == [("A", 1), ("B", 1), ("C", 2)]
        for table in staging.tables.values()
    )
    assert (
        staging.rejects.read().select("archive_id", "reason").collect()
        == [(2, "superseded")] * 3
    )
