"""Tests that key indexes, sort order and bucketing reduce bytes read and rows shuffled for stored tables."""

import re
from dataclasses import replace
from datetime import date, timedelta
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filingworks import schemas
from filingworks.analytics.prices import load_prices, select_days, select_n_days
from filingworks.functions.expressions import with_sql_columns
from filingworks.plans import filings, ledger
from filingworks.sources import key_index
from filingworks.sources.stored import StoredTable
from filingworks.sources.tables import staged_table
from tests.builders import RandomFilingGenerator, trade, write_tables
from tests.compare import assert_matches_spec, get_final_plan, get_peak_metric


@pytest.fixture
def bytes_read(spark, monkeypatch):
    """Yield a function that runs an action and returns the bytes read by Spark scans and index lookups."""
    lookup_bytes = spark.sparkContext.accumulator(0)
    original_open = key_index._open

    class ByteCountingFile:
        def __init__(self, file):
            self.file = file

        def __getattr__(self, name):
            return getattr(self.file, name)

        def read_buffer(self, length):
            lookup_bytes.add(length)
            return self.file.read_buffer(length)

    def get_total_bytes_read():
        statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return lookup_bytes.value + sum(
            fs_stats.getBytesRead() for fs_stats in statistics
        )

    def measure(action):
        bytes_before = get_total_bytes_read()
        action()
        return get_total_bytes_read() - bytes_before

    monkeypatch.setattr(
        key_index,
        "_open",
        lambda *args: pa.PythonFile(ByteCountingFile(original_open(*args)), "r"),
    )
    # Hadoop does not count the bytes of vectored reads.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    yield measure
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def test_key_index_keeps_bytes_read_by_small_insert_stable_as_table_grows(
    spark, tmp_path, bytes_read
):
    def build_rows(start, stop):
        return spark.range(start, stop).selectExpr(
            "md5(string(id)) AS key", "id AS value"
        )

    def measure_insert(table, start):
        return bytes_read(
            lambda: table.insert_absent(
                build_rows(0, 3).union(build_rows(start, start + 3))
            )
        )

    bytes_by_size = {}
    for size in (400_000, 4_000_000):
        table = StoredTable(
            spark, f"{tmp_path}/{size}", build_rows(0, 0).schema, ["key"], index=()
        )
        table.append(build_rows(0, size))
        bytes_by_size[size] = measure_insert(table, size), measure_insert(
            replace(table, pinned=strip_index_files(table.manifest)), size + 3
        )
        assert table.read().count() == size + 6
    (small_indexed, small_scan), (large_indexed, large_scan) = bytes_by_size.values()
    assert (
        0 < large_indexed < 1.5 * small_indexed
        and large_scan > 9 * small_scan
        and large_indexed < large_scan / 50
    )


def strip_index_files(manifest):
    return replace(
        manifest, loads=[replace(load, n_index_files=0) for load in manifest.loads]
    )


def test_ticker_lookup_prunes_most_row_groups_after_loads_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("filingworks.sources.stored._SORTED_ROW_GROUP_BYTES", 16 << 10)
    location = str(tmp_path)
    first_day = date(2025, 1, 1)
    with pytest.raises(FileNotFoundError):
        select_days(spark, "unused", table_location=location)
    for week in range(12):
        prices = spark.range(7 * 3000).selectExpr(
            "concat('S', id % 3000) AS symbol",
            f"date_add(DATE'{first_day}', int({7 * week} + id DIV 3000)) AS price_date",
            "double(id) AS close_price",
            "id AS src_pos",
        )
        table = load_prices(prices, location)
    assert len(table.manifest.loads) == 3

    for _ in ("as loaded", "compacted"):
        footers = [
            pq.read_metadata(unquote(urlparse(file).path))
            for file in table.read().inputFiles()
        ]
        row_group_stats = [
            footer.row_group(n).column(0).statistics
            for footer in footers
            for n in range(footer.num_row_groups)
        ]
        assert 10 * sum(
            stats.min <= "S1500" <= stats.max for stats in row_group_stats
        ) < len(row_group_stats)
        lookup = select_days(
            spark, "unused", "S1500", "2025-01-01", "2025-12-31", location
        )
        assert 10 * get_peak_metric(lookup, "numOutputRows") < table.read().count()
        assert sorted(row.price_date for row in lookup.collect()) == [
            first_day + timedelta(n) for n in range(84)
        ]
        table.compact()
    assert (
        select_n_days(spark, "unused", "2025-01-06", 3, table_location=location).count()
        == 5 * 3000
    )


N_BUCKETS = 5
LOOKUP_JOINS = [filings.join_submissions, filings.join_owners]


@pytest.fixture(scope="module")
def plain_and_staged(spark, tmp_path_factory):
    """Write the same rows to plain tables and, via two appends and a delete, bucketed tables. Two filings hold most rows."""
    rows_by_table = RandomFilingGenerator(seed=4).filings(400)
    hot_key_owner = next(
        row for row in rows_by_table["owners"] if row["accession_number"] == "1-0001"
    )
    rows_by_table["transactions"] += [
        trade(
            "1-0001" if i % 2 else "orphan",
            quarter=hot_key_owner["src_quarter"],
            src_pos=10**7 + i,
        )
        for i in range(10_000)
    ]
    plain_dir = write_tables(tmp_path_factory.mktemp("plain"), **rows_by_table)
    staged_dir = str(tmp_path_factory.mktemp("staged"))
    for name in schemas.LINE_TABLE_SCHEMAS:
        table = staged_table(spark, staged_dir, name, N_BUCKETS)
        df = spark.read.parquet(f"{plain_dir}/{name}.parquet").selectExpr(
            "*", "0 AS archive_id", "src_pos AS line_no"
        )
        superseded = with_sql_columns(
            df.where("src_pos % 9 = 0"), archive_id="1", src_pos="src_pos + 100000000"
        )
        table.append(df.where("src_pos % 2 = 0").union(superseded))
        table.append(df.where("src_pos % 2 = 1"))
        table.upsert(superseded, delete_where="true")
    return plain_dir, staged_dir


@pytest.mark.parametrize("job", [*LOOKUP_JOINS, ledger.trade_ledger])
def test_bucketed_results_match_unbucketed_results(spark, plain_and_staged, job):
    plain_dir, staged_dir = plain_and_staged
    assert assert_matches_spec(job(spark, staged_dir), plain_dir, job.__name__) > 100
    assert spark.catalog.listTables() == []


def find_shuffled_tables(plan):
    """Return the staged tables whose first exchange is a shuffle, ignoring scans that read only deleted keys."""
    ancestor_exchanges, shuffled_tables = [], set()
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        ancestor_exchanges = [
            (depth, exchange)
            for depth, exchange in ancestor_exchanges
            if depth < len(line) - len(node)
        ]
        if scan_match := re.search(
            r"FileScan.*accession_number#.*/(\w+)\.staged", node
        ):
            shuffled_tables |= (
                {scan_match[1]}
                if ancestor_exchanges
                and ancestor_exchanges[-1][1].startswith("Exchange")
                else set()
            )
        elif re.match("(Broadcast)?Exchange", node):
            ancestor_exchanges.append((len(line) - len(node), node))
    return shuffled_tables


@pytest.mark.parametrize("job", [*LOOKUP_JOINS, ledger.ledger_from])
def test_join_avoids_shuffling_bucketed_tables_and_splits_hot_key(
    spark, plain_and_staged, configure, job
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    joined = job(spark, plain_and_staged[1]).withColumn("task", F.spark_partition_id())
    plan = get_final_plan(joined)
    assert (
        find_shuffled_tables(plan) == {"nonderiv_trans"}
        and "SortMergeJoin" in plan
        and "Bucketed: true" in plan
    )
    partition_ids = [
        row.task for row in joined.collect() if row.accession_number == "1-0001"
    ]
    assert (
        len(partition_ids) >= 5000
        and max(map(partition_ids.count, range(N_BUCKETS)))
        < 1.2 * len(partition_ids) / N_BUCKETS
    )
