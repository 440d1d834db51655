"""Trading calendar inferred from prices, and a forward-filled daily series for every ticker.

Closes are aggregated to one row per date before the calendar is derived, and a symbol has at most one
close per day. Every window partition is therefore bounded by the number of dates, regardless of symbol count.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filingworks.analytics.prices import (
    SYMBOL_DATE_WINDOW,
    read_price_history,
    filter_usable_closes,
)
from filingworks.catalog import job
from filingworks.functions.expressions import with_sql_columns, aliased_columns
from filingworks.scratch import materialized, new_scratch_path
from filingworks.sources.stored import StoredTable

_CALENDAR_SCHEMA = "price_date DATE, day_no INT, n_closes BIGINT, n_listed BIGINT"
_PANEL_SCHEMA = "symbol STRING, price_date DATE, day_no INT, close_date DATE, close_price DOUBLE, days_stale INT"


def _aggregate_price_dates(close_intervals: DataFrame) -> DataFrame:
    """Count closes and listed symbols per price date, with the running count of trading days as ``day_no``."""
    daily_counts = close_intervals.groupBy("price_date").agg(
        *aliased_columns(
            n_closes="count(*)",
            n_first="count_if(is_first)",
            n_last="count_if(next_date IS NULL)",
        )
    )
    running_window = "OVER (PARTITION BY 0 ORDER BY price_date)"
    listed_counts = with_sql_columns(
        daily_counts, n_listed=f"sum(n_first - n_last) {running_window} + n_last"
    )
    return with_sql_columns(
        with_sql_columns(listed_counts, is_open="2 * n_closes >= n_listed"),
        day_no=f"int(count_if(is_open) {running_window})",
    )


def _forward_fill_closes(close_intervals: DataFrame, dates: DataFrame) -> DataFrame:
    """Forward-fill each close over the trading days until the symbol's next close, generating no surplus rows."""
    start_bounds = dates.selectExpr(
        "price_date", "day_no AS close_no", "day_no + int(NOT is_open) AS first_no"
    )
    end_bounds = start_bounds.selectExpr(
        "price_date AS next_date", "first_no - 1 AS last_no"
    )
    bounded = close_intervals.join(start_bounds, "price_date").join(
        end_bounds, "next_date", "left"
    )
    fill_ranges = with_sql_columns(
        bounded, last_no="coalesce(last_no, close_no)"
    ).where("first_no <= last_no")
    filled = with_sql_columns(
        fill_ranges.withColumnRenamed("price_date", "close_date"),
        day_no="explode(sequence(first_no, last_no))",
    )
    trading_days = dates.where("is_open").select("day_no", "price_date")
    return with_sql_columns(
        filled.join(trading_days, "day_no"), days_stale="day_no - close_no"
    )


@dataclass(frozen=True)
class PricePanel:
    """Stored tables for the trading ``calendar`` and each symbol's daily price ``series``.

    A symbol is listed from its first close to its last. A trading day is any date, including weekends, on
    which at least one symbol and at least half of the listed symbols have a close. Each listed symbol's latest
    close is forward-filled, and ``days_stale`` counts trading days since it, so halts appear as runs of stale rows.
    """

    calendar: StoredTable
    series: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Return the panel whose tables are stored under ``location``."""
        series_key = ["symbol", "price_date"]
        return cls(
            StoredTable(
                spark,
                f"{location}/calendar",
                StructType.fromDDL(_CALENDAR_SCHEMA),
                ["price_date"],
            ),
            StoredTable(
                spark,
                f"{location}/series",
                StructType.fromDDL(_PANEL_SCHEMA),
                series_key,
                sort_by=series_key,
            ),
        )

    def rebuild(self, closes: DataFrame) -> None:
        """Fully rebuild both tables from all usable closes, since a late-arriving price can renumber every later day."""
        window_exprs = {
            "is_first": f"lag(price_date) {SYMBOL_DATE_WINDOW} IS NULL",
            "next_date": f"lead(price_date) {SYMBOL_DATE_WINDOW}",
        }
        with materialized(
            with_sql_columns(closes, **window_exprs)
        ) as close_intervals, materialized(
            _aggregate_price_dates(close_intervals)
        ) as dates:
            self.series.replace(_forward_fill_closes(close_intervals, dates))
            self.calendar.replace(dates.where("is_open"))


@job
def daily_price_panel(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    prices_location: str | None = None,
) -> DataFrame:
    """Infer the trading calendar from prices and store a forward-filled daily series that marks stale closes."""
    panel = PricePanel.at(spark, location or new_scratch_path(spark, "panel"))
    panel.rebuild(
        filter_usable_closes(read_price_history(spark, data_dir, prices_location))
    )
    return panel.series.read()
