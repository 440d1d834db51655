"""Test that the shuffle size of an incremental load scales with the affected rows, not the table size."""

import pytest
from pyspark.sql import DataFrameWriter

from filingworks.analytics.prices import load_prices
from filingworks.functions.expressions import with_sql_columns
from filingworks.plans.amendments import CurrentTrades
from filingworks.plans.directories import OwnerDirectory
from filingworks.streaming.alerts import price_move_job
from tests.compare import get_peak_metric

N_EXISTING_ROWS = 20_000

pytestmark = pytest.mark.usefixtures("cluster_plans", "large_tables")


@pytest.fixture
def largest_shuffle(monkeypatch):
    """Provide a function that runs a load and returns the row count of the largest shuffle across its writes."""

    def measure(load_fn):
        shuffle_sizes = []
        original_write = DataFrameWriter.parquet

        def write_spy(writer, *args, **options):
            shuffle_sizes.append(get_peak_metric(writer._df, "shuffleRecordsWritten"))
            original_write(writer, *args, **options)

        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_spy)
            load_fn()
        return max(shuffle_sizes)

    return measure


def lines(spark, start, stop):
    """Build one row per filing with every column these loads read; owners and symbols repeat every N_EXISTING_ROWS."""
    return with_sql_columns(
        spark.range(start, stop).toDF("src_pos"),
        **dict.fromkeys(
            ["rptownercik", "symbol", "issuertradingsymbol"],
            f"string(src_pos % {N_EXISTING_ROWS})",
        ),
        **dict.fromkeys(
            ["accession_number", "rptownername", "rptowner_title"], "string(src_pos)"
        ),
        **dict.fromkeys(["issuercik", "src_quarter", "trans_acquired_disp_cd"], "'A'"),
        **dict.fromkeys(
            ["filing_date", "period_of_report", "trans_date"], "DATE'2025-01-01'"
        ),
        **dict.fromkeys(
            ["close_price", "transdollars"],
            f"double(1 + src_pos DIV {N_EXISTING_ROWS})",
        ),
        price_date=f"date_add(DATE'2025-01-01', int(src_pos DIV {N_EXISTING_ROWS}))",
        document_type=f"IF(src_pos < {N_EXISTING_ROWS}, '4', '4/A')",
    )


def test_price_insert_shuffle_is_bounded(spark, tmp_path, largest_shuffle):
    table = load_prices(lines(spark, 0, N_EXISTING_ROWS), str(tmp_path))
    assert (
        largest_shuffle(
            lambda: load_prices(
                lines(spark, N_EXISTING_ROWS - 5, N_EXISTING_ROWS + 5), str(tmp_path)
            )
        )
        <= 10
    )
    assert table.read().count() == N_EXISTING_ROWS + 5


def test_amendment_merge_shuffle_is_bounded(spark, tmp_path, largest_shuffle):
    current = CurrentTrades.at(spark, str(tmp_path))
    current.merge(lines(spark, 0, N_EXISTING_ROWS))
    assert (
        largest_shuffle(
            lambda: current.merge(lines(spark, N_EXISTING_ROWS, N_EXISTING_ROWS + 5))
        )
        <= 10
    )
    assert current.trades.read().selectExpr("count(*)", "sum(n_replaced)").first() == (
        N_EXISTING_ROWS,
        5,
    )


def test_owner_upsert_shuffle_is_bounded(spark, tmp_path, largest_shuffle):
    directory = OwnerDirectory.at(spark, str(tmp_path))
    directory.upsert(lines(spark, 0, N_EXISTING_ROWS))
    assert (
        largest_shuffle(
            lambda: directory.upsert(lines(spark, N_EXISTING_ROWS, N_EXISTING_ROWS + 5))
        )
        <= 10
    )
    assert directory.read().selectExpr("count(*)", "sum(n_filings)").first() == (
        N_EXISTING_ROWS,
        N_EXISTING_ROWS + 5,
    )


def test_price_screen_shuffle_is_bounded(spark, tmp_path, largest_shuffle):
    job = price_move_job(
        lines(spark, 0, 0), lines(spark, 0, N_EXISTING_ROWS), str(tmp_path)
    )
    job.apply_batch(lines(spark, 0, 2 * N_EXISTING_ROWS - 5))
    assert (
        largest_shuffle(
            lambda: job.apply_batch(
                lines(spark, 2 * N_EXISTING_ROWS - 5, 2 * N_EXISTING_ROWS)
            )
        )
        <= 5 * 9
    )
    assert job.table.read().count() == N_EXISTING_ROWS
