"""Test stored tables, CSV I/O and scratch storage."""

import csv
import random
import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from filingworks.scratch import materialize, materialized, new_scratch_path
from filingworks.sources.csv_files import read_csv, write_csv
from filingworks.sources.stored import StoredTable
from tests.compare import get_final_plan

SCHEMA = "key string, value int, part string"


@pytest.fixture
def table(spark, tmp_path, large_tables):
    return StoredTable(
        spark,
        f"{tmp_path}/my table",
        StructType.fromDDL(SCHEMA),
        ["key"],
        partition_by=["part"],
    )


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(
        [(key, value, "p") for key, value in values.items()], SCHEMA
    )


def content(table):
    return sorted((row.key, row.value) for row in table.read().collect())


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert table.read().columns == ["key", "value", "part"]
    assert content(table) == []


def test_insert_absent_skips_existing_keys(table, rows):
    for batch in (rows(a=1), rows(a=2, b=2), rows(a=2, b=2)):
        table.insert_absent(batch)
    assert content(table) == [("a", 1), ("b", 2)]


def test_handles_null_keys_and_special_partition_values(spark, table):
    edge_cases_df = spark.createDataFrame(
        [(None, 1, ""), ("", 2, "007"), ("c", 3, "a/b=c %")], SCHEMA
    )
    table.insert_absent(edge_cases_df)
    table.insert_absent(edge_cases_df)
    assert table.read().orderBy("value").collect() == edge_cases_df.collect()


def test_upserts_deletes_and_reinserts(table, rows):
    table.upsert(rows(a=1, b=1, c=1, never=0), delete_where="value = 0")
    table.upsert(rows(a=2, b=0, c=0, d=2), delete_where="value = 0")
    table.insert_absent(rows(a=3, b=3))
    assert content(table) == [("a", 2), ("b", 3), ("d", 2)]


def test_conditional_upsert_keeps_top_ranked_row_per_key(table, rows):
    table.upsert_if_ahead(rows(a=5, b=5), ["value DESC"])
    table.upsert_if_ahead(rows(a=4, b=6, c=1).union(rows(c=2)), ["value DESC"])
    assert content(table) == [("a", 5), ("b", 6), ("c", 2)]


def test_compaction_preserves_rows_and_deletes_no_files(table, rows):
    table.upsert(rows(a=1, b=1))
    table.upsert(rows(a=2))
    superseded_dirs = table.compact()
    assert content(table) == [("a", 2), ("b", 1)]
    assert len(superseded_dirs) == 2 and all(
        Path(directory).is_dir() for directory in superseded_dirs
    )
    assert all("snapshot" in file for file in table.read().inputFiles())


def test_compaction_skips_unfragmented_partitions_and_returns_superseded_dirs(
    spark, table
):
    table.insert_absent(
        spark.createDataFrame(
            [("a", 1, "old"), ("b", 1, "a/b %"), ("c", 1, "")], SCHEMA
        )
    )
    old_files = {file for file in table.read().inputFiles() if "part=old" in file}
    table.upsert(
        spark.createDataFrame(
            [("b", 2, "a/b %"), ("c", 0, ""), ("d", 2, "new")], SCHEMA
        ),
        "value = 0",
    )
    superseded_dirs = table.compact()
    assert sorted(Path(directory).name[:5] for directory in superseded_dirs) == [
        "load=",
        "part=",
        "part=",
    ]
    for directory in superseded_dirs:
        shutil.rmtree(directory)

    assert old_files and old_files < set(table.read().inputFiles())
    keys = spark.createDataFrame([(key,) for key in "abcd"], "key string")
    lookup_rows = table.read(near=keys, columns=["key", "value"]).collect()
    assert content(table) == sorted(lookup_rows) == [("a", 1), ("b", 2), ("d", 2)]
    assert "Exchange" not in get_final_plan(table.read())
    version = table.manifest.version
    assert table.compact() == [] and table.manifest.version == version


def test_repeated_upserts_do_not_rewrite_unchanged_partition(spark, table):
    def list_partition_files(partition):
        return [
            file for file in table.read().inputFiles() if f"part={partition}" in file
        ]

    table.append(
        spark.range(100).selectExpr(
            "id AS key", "-1 AS value", "IF(id < 50, 'busy', 'idle') AS part"
        )
    )
    idle_files = list_partition_files("idle")
    for value in range(60):
        table.upsert(
            spark.sql(f"SELECT {value % 7} AS key, {value} AS value, 'busy' AS part")
        )
    assert (
        sorted(list_partition_files("idle")) == sorted(idle_files)
        and len(list_partition_files("busy")) < 10
    )
    assert dict(content(table)) == {str(key): -1 for key in range(100)} | {
        str(value % 7): value for value in range(60)
    }


def test_read_lists_only_scanned_load_dirs(table, rows, monkeypatch):
    for value in range(5):
        table.upsert(rows(a=value))
    monkeypatch.setattr(
        "filingworks.sources.folders._matches",
        Mock(side_effect=AssertionError("listed")),
    )
    assert [row.value for row in table.read(near=rows(a=0)).collect()] == [4]


def test_concurrent_writers_do_not_duplicate_or_lose_keys(table, rows):
    read_barrier, attempts = Barrier(3), []

    def write(writer_id):
        def insert(snapshot):
            attempts.append(writer_id)
            if attempts.count(writer_id) == 1:
                read_barrier.wait(60)
            snapshot.insert_absent(
                rows(shared=writer_id, **{f"own{writer_id}": writer_id})
            )

        table.update(insert)

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(write, range(3)))
    assert [key for key, _ in content(table)] == [
        "own0",
        "own1",
        "own2",
        "shared",
    ] and len(attempts) >= 5


def test_reads_and_upserts_legacy_table_without_manifest(table, rows):
    legacy_loads = {
        "7-insert": rows(gone=1),
        "8-snapshot": rows(a=1, b=1),
        "9-upsert": rows(a=2),
    }
    for name, df in legacy_loads.items():
        df.write.parquet(
            f"{table.location}/load=00000000{name}-0a1b2c3d", partitionBy="part"
        )
    assert content(table) == [("a", 2), ("b", 1)]
    table.upsert(rows(a=3))
    assert content(table) == [("a", 3), ("b", 1)]


def test_large_load_keys_are_not_broadcast(table, rows, monkeypatch, cluster_plans):
    monkeypatch.setattr("filingworks.sources.stored._MAX_BROADCAST_KEYS", 1)
    table.append(rows(a=1))
    new_df = table.absent(rows(a=2, b=2))
    assert "Broadcast" not in get_final_plan(new_df) and [
        row.key for row in new_df.collect()
    ] == ["b"]


def test_csv_is_valid_ordered_and_round_trips(spark, tmp_path, cluster_plans):
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        "'",
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        "#",
        "\0",
        "﻿",
        "é",
        "𝒳",
        "null",
        "TEXT",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(3000)] + [
        "x" * 200_000,
        None,
    ]
    amounts = [0.1 * 3, 1.25e7, -5e-324, None]
    dates = [date(2025, 1, 5), date(25, 1, 1), None]
    data = [
        (text, index, rng.choice(amounts), rng.choice(dates), text)
        for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        data, "text string, place bigint, amount double, day date, last string"
    )
    write_csv(df.orderBy("place"), f"{tmp_path}/out")

    expected = [
        (text or "", *other_fields, text or "") for text, *other_fields, _ in data
    ]
    assert (
        read_csv(spark, f"{tmp_path}/out", df.schema).orderBy("place").collect()
        == expected
    )

    csv.field_size_limit(1 << 20)
    parsed_texts = []
    for part_file in sorted((tmp_path / "out").glob("part-*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *csv_rows = csv.reader(
                file, quoting=csv.QUOTE_NONNUMERIC, strict=True
            )
        assert header == ["TEXT", "PLACE", "AMOUNT", "DAY", "LAST"]
        parsed_texts += [row[0] for row in csv_rows]
    assert parsed_texts == [text or "" for text in texts]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialized_context_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(5)) as temp_df:
        files = [Path(urlparse(file).path) for file in temp_df.inputFiles()]
        assert temp_df.count() == 5
    assert not any(file.exists() for file in files)
    assert retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "rows")
