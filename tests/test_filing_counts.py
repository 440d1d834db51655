"""Tests for streaming filing counts per issuer and the narrow stored table that backs them."""

from datetime import date, timedelta

import pytest
from pyspark.sql.types import StructType

from filingworks.sources.stored import StoredTable
from filingworks.streaming.filings import stream_issuer_filing_counts
from tests.builders import submission, write_tables
from tests.compare import get_final_plan

SCHEMA = "key string, value int"


def test_edge_case_counts_are_exact_and_read_with_one_shuffle(
    spark, tmp_path, cluster_plans
):
    # Synthetic submissions. The late-arriving rows contain three duplicates and one new filing per issuer.
    rows = [
        submission("A"),
        submission("A", filing_date="14-JAN-2025", document_type="4/A"),
        submission("A", issuer="I2"),
        submission(None, issuer="I3"),
        submission("B", issuer=None),
        submission("B", issuer=""),
        submission("B", filing_date=None),
        submission("B", filing_date="soon"),
        submission("C", document_type=None),
    ]
    late_rows = [*rows[:3], *(submission("D", issuer) for issuer in ("I1", "I2", "I3"))]
    counts = stream_issuer_filing_counts(
        spark, write_tables(tmp_path, submissions=[*rows, *late_rows])
    )

    mondays = [date(2024, 12, 16) + timedelta(weeks=week) for week in range(4)]
    assert sorted(counts.collect()) == [
        *(("I1", monday, 3, int(monday > mondays[0])) for monday in mondays),
        ("I1", date(2025, 1, 13), 1, 1),
        *((issuer, monday, 2, 0) for issuer in ("I2", "I3") for monday in mondays),
    ]
    plan = get_final_plan(counts)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("is_narrow", [False, True])
def test_reads_latest_row_per_key_with_null_keys_deletes_and_reinserts(
    spark, tmp_path, is_narrow
):
    table = StoredTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], is_narrow=is_narrow
    )
    assert table.read().collect() == []
    initial_rows = [(None, 1), ("", 1), ("gone", 1), ("back", 1), ("blanked", 1)]
    changes = [(None, 2), ("gone", 0), ("back", 0), ("blanked", None)]
    for batch in (initial_rows, changes, [], changes):
        table.upsert(
            spark.createDataFrame(batch, SCHEMA).coalesce(1), delete_where="value = 0"
        )
    table.insert_absent(
        spark.createDataFrame([("back", 3), (None, 3)], SCHEMA).coalesce(1)
    )

    expected = [(None, 2), ("", 1), ("back", 3), ("blanked", None)]
    assert table.read().orderBy("key").collect() == expected
    assert ("Window" in get_final_plan(table.read())) == is_narrow
    table.compact()
    assert table.read().orderBy("key").collect() == expected


def test_narrow_table_read_uses_broadcast_join_after_small_upsert(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], is_narrow=True
    )
    for n_rows in (5000, 1):
        table.upsert(spark.range(n_rows).selectExpr("id AS key", "id AS value"))
    assert "BroadcastHashJoin" in get_final_plan(table.read())
