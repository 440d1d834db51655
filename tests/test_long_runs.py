"""Tests that per-run cost and scratch space do not grow with load history in long-running pipelines."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from filingworks.scratch import new_scratch_path
from filingworks.sources.stored import StoredTable
from filingworks.streaming.ingest import ingest_job


def list_scratch_tables(spark):
    """Return the directories containing Parquet files in this process's scratch space."""
    return {
        file.parent
        for file in Path(urlparse(new_scratch_path(spark, "any")).path).parent.rglob(
            "*.parquet"
        )
    }


def test_insert_into_large_table_evaluates_input_once(spark, tmp_path, large_tables):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    table = StoredTable(spark, str(tmp_path), spark.range(0).schema, ["id"], index=())
    table.append(spark.range(10))
    table.insert_absent(spark.range(5, 15).mapInArrow(count_rows, "id long"))
    assert (rows_evaluated.value, table.read().count()) == (10, 15)


def test_sequence_numbers_resume_from_metadata_or_fall_back_to_scan(
    spark, tmp_path, monkeypatch
):
    def build_rows(keys):
        return spark.createDataFrame([(key,) for key in keys], "key string")

    initial_rows = build_rows("x").selectExpr("key", "7L AS serial")
    table = StoredTable(spark, str(tmp_path), initial_rows.schema, ["key"])
    assert table.highest("serial") == 0
    table.append(initial_rows)
    for keys in ("cxb", "bx", "ac"):
        table.insert_numbered(build_rows(keys), ["key"], "serial")
    table.compact()
    assert dict(table.read().collect()) == {"x": 7, "b": 8, "c": 9, "a": 10}
    monkeypatch.setattr(
        StoredTable, "read", Mock(side_effect=AssertionError("scanned"))
    )
    assert table.highest("serial") == 10
