"""Test that loads are idempotent, order-independent and recoverable after a job failure."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from filingworks.cli import run_command
from filingworks.plans.directories import OwnerDirectory
from filingworks.plans.filings import build_filing_details
from filingworks.plans.ledger import ledger_from, trade_ledger
from filingworks.schemas import PRICES_SCHEMA
from filingworks.sources.tables import RawTables
from filingworks.streaming import alerts, filings
from filingworks.streaming.ingest import ingest_job
from filingworks.streaming.runner import RawFeeds
from tests.builders import (
    RandomFilingGenerator,
    close,
    owner,
    submission,
    trade,
    write_tables,
)
from tests.compare import assert_matches_spec


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **RandomFilingGenerator(seed=2).filings(300)
    )


def count_rows_in_last_load(spark, table):
    return (
        spark.read.schema(table.schema)
        .parquet(str(max(Path(table.location).glob("load=*"))))
        .count()
    )


def crash_before_checkpoint_commit(job):
    """Fail the job after it writes its next micro-batch but before the checkpoint commit, so Spark replays it."""

    def apply_and_crash(batch):
        job.apply_batch(batch)
        raise RuntimeError("power cut")

    with pytest.raises(Exception, match="power cut"):
        replace(job, apply_batch=apply_and_crash).run()


def test_ledger_build_is_idempotent(spark, data_dir, tmp_path):
    trade_ledger(spark, data_dir, str(tmp_path))
    assert_matches_spec(
        trade_ledger(spark, data_dir, str(tmp_path)), data_dir, "trade_ledger"
    )


def test_owner_directory_upsert_is_order_independent_and_idempotent(
    spark, data_dir, tmp_path, large_tables
):
    owners = RawTables(spark, data_dir).owners
    directory = OwnerDirectory.at(spark, str(tmp_path))
    for batch in (
        owners.where("src_quarter >= '2025'"),
        owners.where("src_quarter < '2025'"),
        owners,
    ):
        directory.upsert(batch)
    assert count_rows_in_last_load(spark, directory.records) == 0
    assert_matches_spec(directory.read(), data_dir, "owner_directory_upsert")


STREAMING_JOBS = {
    "stream_report_upsert": lambda streams, _, out: filings.report_upsert_job(
        streams.lines, out
    ),
    "stream_top_filings": lambda streams, _, out: filings.leaderboard_job(
        streams.transactions, out
    ),
    "stream_issuer_filing_counts": lambda streams, _, out: filings.filing_counts_job(
        streams.submissions, out
    ),
    "stream_large_trade_alerts": lambda streams, tables, out: alerts.large_trade_job(
        streams.transactions, tables.submissions, out
    ),
    "stream_latest_holdings": lambda streams, tables, out: filings.latest_holdings_job(
        streams.transactions, build_filing_details(tables.lines), out
    ),
}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_streaming_jobs_handle_late_data_and_batch_replay(
    spark, data_dir, tmp_path, name
):
    tables = RawTables(spark, data_dir)
    streams = RawFeeds(spark, write_tables(tmp_path / "feeds"))

    def append_source_rows(condition):
        for table in ("nonderiv_trans", "submissions", "reporting_owners"):
            df = spark.read.parquet(f"{data_dir}/{table}.parquet").where(condition)
            df.write.mode("append").parquet(f"{streams.data_dir}/{table}.parquet")

    append_source_rows("src_pos % 2 = 0")
    crash_before_checkpoint_commit(
        STREAMING_JOBS[name](streams, tables, f"{tmp_path}/table")
    )
    append_source_rows("src_pos % 2 = 1")
    resumed_job = STREAMING_JOBS[name](streams, tables, f"{tmp_path}/table")
    resumed_job.run()
    assert_matches_spec(resumed_job.table.read(), data_dir, name)


def test_late_prices_create_update_and_retract_alert(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "raw",
        transactions=[trade("A")],
        submissions=[submission("A")],
        owners=[owner("A")],
    )
    job = alerts.price_move_job(
        RawFeeds(spark, data_dir).prices,
        ledger_from(spark, data_dir),
        f"{tmp_path}/moves",
    )
    positions = iter(range(100))

    def append_prices(closes):
        rows = [
            close(f"2025-01-{day:02}", price) | {"src_pos": next(positions)}
            for day, price in closes.items()
        ]
        spark.createDataFrame(rows, PRICES_SCHEMA).write.mode("append").parquet(
            f"{data_dir}/ticker_prices.parquet"
        )

    def run_and_collect_alerts():
        job.run()
        return [
            (row.base_close, row.alert_date.day) for row in job.table.read().collect()
        ]

    append_prices({8: 100.0, 13: 120.0})
    crash_before_checkpoint_commit(job)
    assert run_and_collect_alerts() == [(100, 13)]
    append_prices({8: 500.0, 7: 90.0})
    assert run_and_collect_alerts() == [(90, 8)]
    append_prices({5: 115.0})
    assert run_and_collect_alerts() == []


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_price_alerts_are_independent_of_batch_size(
    spark, sample_dir, tmp_path, monkeypatch, files_per_batch
):
    monkeypatch.setattr("filingworks.streaming.runner.FILES_PER_BATCH", files_per_batch)
    prices = pq.read_table(f"{sample_dir}/ticker_prices.parquet").sort_by("src_pos")
    source_dir = tmp_path / "ticker_prices.parquet"
    source_dir.mkdir()
    for part in range(3):
        pq.write_table(prices[part::3], source_dir / f"{part}.parquet")
        os.utime(source_dir / f"{part}.parquet", (1_750_000_000 - part,) * 2)
    job = alerts.price_move_job(
        RawFeeds(spark, str(tmp_path)).prices,
        ledger_from(spark, sample_dir),
        f"{tmp_path}/out",
    )
    job.run()
    assert len(list(Path(job.table.location).glob("load=*"))) == 3 // files_per_batch
    assert_matches_spec(
        job.table.read().drop("month"), sample_dir, "stream_price_move_alerts"
    )


def test_cli_runs_streaming_job(spark, data_dir, tmp_path):
    RawTables(spark, data_dir).transactions.write.parquet(
        f"{tmp_path}/nonderiv_trans.parquet"
    )
    run_command(
        spark,
        [
            "follow",
            "leaderboard",
            "--feeds",
            str(tmp_path),
            "--table",
            f"{tmp_path}/board",
        ],
    )
    assert_matches_spec(
        spark.read.parquet(f"{tmp_path}/board").drop("load"),
        data_dir,
        "stream_top_filings",
    )
