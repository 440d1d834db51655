"""Test price lookups and the price-move screen against hand-calculated results."""

import pytest

from filingworks.analytics.prices import (
    load_prices,
    build_price_history,
    select_days,
    select_n_days,
)
from filingworks.analytics.screens import PriceMoveScreen, price_move_screen
from filingworks.cli import run_command
from filingworks.sources.tables import RawTables
from tests.builders import close, owner, submission, trade, write_tables
from tests.compare import assert_same_rows, records


@pytest.fixture
def data_dir(tmp_path):
    history = [
        close(f"2025-01-{day:02}", 111.0 if day == 13 else 100.0)
        for day in range(1, 16)
    ]
    prices = [*history, close("2025-01-05", 999.0), close("2025-01-05", None, "aaa")]
    return write_tables(
        tmp_path,
        transactions=[trade("A")],
        submissions=[submission("A")],
        owners=[owner("A")],
        prices=prices,
    )


def test_date_range_is_inclusive_and_deduplicates_to_first_download(spark, data_dir):
    assert [
        row.close_price
        for row in select_days(
            spark, data_dir, "AAA", "2025-01-05", "2025-01-07"
        ).collect()
    ] == [100] * 3


def test_seven_day_lookup_returns_nine_dates(spark, data_dir):
    rows = select_n_days(spark, data_dir, "2025-01-05", 7, "AAA").collect()
    assert sorted(row.price_date.day for row in rows) == list(range(5, 14))


@pytest.mark.parametrize(
    ("threshold", "interval", "flagged"),
    [(10, 7, True), (11, 7, False), (10, 6, False)],
)
def test_screen_threshold_and_interval_boundaries(
    spark, data_dir, threshold, interval, flagged
):
    assert (
        price_move_screen(spark, data_dir, threshold, interval).first().flagged
        is flagged
    )


@pytest.mark.parametrize(
    ("threshold", "interval"), [(-1, 7), (51, 7), (2.5, 7), (10, 0), (10, 15)]
)
def test_screen_rejects_invalid_parameters(threshold, interval):
    with pytest.raises(ValueError, match="must be"):
        PriceMoveScreen(threshold, interval)


def test_incremental_and_repeated_loads_match_full_load(spark, data_dir, tmp_path):
    downloads = RawTables(spark, data_dir).prices
    for batch in (
        downloads.where("src_pos <= 8"),
        downloads.where("src_pos > 8"),
        downloads,
    ):
        table = load_prices(batch, f"{tmp_path}/prices")
    assert_same_rows(records(table.read()), records(build_price_history(downloads)))


def test_cli_loads_and_shows_single_ticker(spark, data_dir, tmp_path, capsys):
    table_args = ["--table", f"{tmp_path}/prices"]
    run_command(
        spark,
        [
            "load-prices",
            *table_args,
            "--downloads",
            f"{data_dir}/ticker_prices.parquet",
            "--ticker",
            "AAA",
        ],
    )
    run_command(
        spark,
        [
            "show-prices",
            *table_args,
            "--ticker",
            "aaa",
            "--first-day",
            "2025-01-01",
            "--last-day",
            "2025-01-09",
        ],
    )
    run_command(
        spark,
        [
            "show-prices",
            *table_args,
            "--ticker",
            "AAA",
            "--first-day",
            "2025-01-12",
            "--days",
            "0",
        ],
    )
    assert capsys.readouterr().out == "2025-01-12 100.0\n2025-01-13 111.0\n"
