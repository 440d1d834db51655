"""Screen trades for sharp price moves in the trader's favour.

A flag marks a trade for review. It says nothing about whether the trade was lawful.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filingworks.analytics.prices import (
    TRADE_DAY_KEY,
    explode_by_trade_day,
    read_usable_closes,
    join_subsequent_prices,
    lookup_end_offset,
)
from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.operators.keyed import skew_join
from filingworks.operators.runs import with_run_start
from filingworks.plans.cleaning import IS_OPEN_MARKET
from filingworks.plans.ledger import ledger_from

MAX_THRESHOLD_PCT = 50
MAX_INTERVAL_DAYS = 14

# An owner's trades with the same symbol, date and direction reflect one decision, so they count as one event.
TRADE_EVENT_KEY = ("rptownercik", *TRADE_DAY_KEY, "trans_acquired_disp_cd")

HAS_DIRECTION = "trans_acquired_disp_cd IN ('A', 'D')"

# Placeholder values that filers enter when the issuer has no ticker.
_SYMBOL_PLACEHOLDERS = ("NONE", "N/A")


def is_favourable_move(high_col: str, low_col: str, threshold_pct: int | str) -> str:
    """Return a SQL predicate for a move from ``base_close`` beyond the threshold: up for acquisitions, down for disposals."""
    return f"""
        CASE trans_acquired_disp_cd
             WHEN 'A' THEN {high_col} * 100 > base_close * (100 + {threshold_pct})
             WHEN 'D' THEN {low_col} * (100 + {threshold_pct}) < base_close * 100
        END IS TRUE"""


@dataclass(frozen=True)
class PriceMoveScreen:
    """Flags trades followed by a favourable move of more than ``threshold_pct`` in the ``interval_days`` lookup window."""

    threshold_pct: int = 10
    interval_days: int = 7

    def __post_init__(self) -> None:
        if self.threshold_pct not in range(MAX_THRESHOLD_PCT + 1):
            raise ValueError(
                f"threshold must be a whole percentage from 0 to {MAX_THRESHOLD_PCT}"
            )
        if self.interval_days not in range(1, MAX_INTERVAL_DAYS + 1):
            raise ValueError(
                f"interval must be a whole number of days from 1 to {MAX_INTERVAL_DAYS}"
            )

    def spans(self, closes: DataFrame) -> DataFrame:
        """Return the count and the first, max and min close for each ``TRADE_DAY_KEY`` with closes in its lookup window."""
        return (
            explode_by_trade_day(closes, self.interval_days)
            .groupBy(*TRADE_DAY_KEY)
            .agg(
                *aliased_columns(
                    n_closes="count(*)",
                    base_close="min_by(close_price, price_date)",
                    max_close="max(close_price)",
                    min_close="min(close_price)",
                )
            )
        )

    def apply(
        self, trades: DataFrame, closes: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Add each trade's window statistics and ``flagged``. With ``how="inner"``, trades without any close are dropped."""
        return with_sql_columns(
            skew_join(trades, self.spans(closes), TRADE_DAY_KEY, how),
            n_closes="coalesce(n_closes, 0)",
            flagged=is_favourable_move("max_close", "min_close", self.threshold_pct),
        )


def screened_occasions(
    ledger: DataFrame, closes: DataFrame, screen: PriceMoveScreen = PriceMoveScreen()
) -> DataFrame:
    """Return one row per ``TRADE_EVENT_KEY`` that has prices, with ``flagged`` and whether any trade was ``open_market``."""
    trade_events = (
        ledger.where(f"{non_blank('rptownercik')} AND {HAS_DIRECTION}")
        .groupBy(*TRADE_EVENT_KEY)
        .agg(*aliased_columns(open_market=f"bool_or({IS_OPEN_MARKET}) IS TRUE"))
    )
    return screen.apply(trade_events, closes, "inner")


def compute_owner_hit_rates(
    trade_events: DataFrame, min_occasions: int = 5
) -> DataFrame:
    """Compute each owner's hit rate and its binomial ``z_score`` against the pooled rate of all owners."""
    owner_counts = trade_events.groupBy("rptownercik").agg(
        *aliased_columns(n_occasions="count(*)", n_flagged="count_if(flagged)")
    )
    overall_rate = owner_counts.selectExpr("sum(n_flagged) / sum(n_occasions)").scalar()
    return (
        owner_counts.where(f"n_occasions >= {min_occasions:d}")
        .withColumn("p", overall_rate)
        .selectExpr(
            "* EXCEPT (p)",
            "n_flagged / n_occasions AS hit_rate",
            "try_divide(n_flagged - n_occasions * p, sqrt(n_occasions * p * (1 - p))) AS z_score",
        )
    )


def sweep_screen_parameters(ledger: DataFrame, closes: DataFrame) -> DataFrame:
    """Count screened and flagged trades for every allowed interval and threshold in a single pass.

    A move that exceeds a threshold also exceeds all lower ones, so each trade day and interval is
    reduced to the number of thresholds exceeded. Only the small histogram of those counts is exploded.
    """
    intervals = range(1, MAX_INTERVAL_DAYS + 1)
    high_low_structs = ", ".join(
        f"struct({days} AS interval_days,"
        f" max(IF(day_offset <= {lookup_end_offset(days)}, close_price, NULL)) AS high,"
        f" min(IF(day_offset <= {lookup_end_offset(days)}, close_price, NULL)) AS low)"
        for days in intervals
    )
    trade_days = (
        ledger.where(HAS_DIRECTION)
        .groupBy(*TRADE_DAY_KEY, "trans_acquired_disp_cd")
        .agg(*aliased_columns(n="count(*)"))
    )
    price_moves = (
        join_subsequent_prices(trade_days, closes, MAX_INTERVAL_DAYS)
        .groupBy(*trade_days.columns)
        .agg(
            *aliased_columns(
                base_close="min_by(close_price, price_date)",
                extremes=f"array({high_low_structs})",
            )
        )
        .selectExpr("*", "inline(extremes)")
        .where("high IS NOT NULL")
    )

    # Only the threshold nearest to the move is ambiguous, so evaluate it with the screen's own predicate.
    ratio_expr = "IF(trans_acquired_disp_cd = 'A', high / base_close, base_close / low)"
    with_nearest_threshold = with_sql_columns(
        price_moves,
        nearest=f"int(least(rint({ratio_expr} * 100 - 100), {MAX_THRESHOLD_PCT}))",
    )
    histogram = (
        with_sql_columns(
            with_nearest_threshold,
            n_passed=f"nearest + int({is_favourable_move('high', 'low', 'nearest')})",
        )
        .groupBy("interval_days", "trans_acquired_disp_cd", "n_passed")
        .agg(*aliased_columns(n="sum(n)"))
    )
    # Add a zero-count bin per interval so every parameter combination gets a row, even if nothing is screened.
    empty_bins = ledger.sparkSession.sql(
        f"SELECT explode(sequence(1, {MAX_INTERVAL_DAYS})) AS interval_days, 0L AS n"
    )
    return (
        histogram.unionByName(empty_bins, allowMissingColumns=True)
        .selectExpr("*", f"explode(sequence(0, {MAX_THRESHOLD_PCT})) AS threshold_pct")
        .groupBy("interval_days", "threshold_pct")
        .agg(
            *aliased_columns(
                n_screened="sum(n)",
                n_flagged_acquired="sum(IF(trans_acquired_disp_cd = 'A' AND threshold_pct < n_passed, n, 0))",
                n_flagged_disposed="sum(IF(trans_acquired_disp_cd = 'D' AND threshold_pct < n_passed, n, 0))",
            )
        )
    )


def find_missing_price_ranges(
    ledger: DataFrame, closes: DataFrame, screen: PriceMoveScreen = PriceMoveScreen()
) -> DataFrame:
    """Merge the lookup windows of trades that have no closes into contiguous date ranges per symbol."""
    end_offset = lookup_end_offset(screen.interval_days)
    unpriced_trade_days = (
        ledger.where(
            ledger.trans_date.isNotNull()
            & ~ledger.issuertradingsymbol.isin("", *_SYMBOL_PLACEHOLDERS)
        )
        .groupBy(*TRADE_DAY_KEY)
        .agg(*aliased_columns(n_trades="count(*)", largest_dollars="max(transdollars)"))
        .join(screen.spans(closes), list(TRADE_DAY_KEY), "left")
        .where("n_closes IS NULL")
        .withColumnRenamed("issuertradingsymbol", "symbol")
    )
    return (
        with_run_start(
            unpriced_trade_days, ["symbol"], "trans_date", end_offset + 1, "first_day"
        )
        .groupBy("symbol", "first_day")
        .agg(
            *aliased_columns(
                last_day=f"date_add(max(trans_date), {end_offset})",
                n_trades="sum(n_trades)",
                largest_dollars="max(largest_dollars)",
            )
        )
    )


@job
def price_move_screen(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: int = 10,
    interval_days: int = 7,
    ledger_location: str | None = None,
) -> DataFrame:
    """Flag acquisitions followed by a sharp price rise and disposals followed by a sharp fall."""
    screened = PriceMoveScreen(threshold_pct, interval_days).apply(
        ledger_from(spark, data_dir, ledger_location),
        read_usable_closes(spark, data_dir),
    )
    return screened.select(
        "src_pos",
        "accession_number",
        "n_closes",
        "base_close",
        "max_close",
        "min_close",
        "flagged",
    )


@job
def screen_parameter_sweep(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """Calibrate the price-move screen by counting its hits for every allowed threshold and interval."""
    return sweep_screen_parameters(
        ledger_from(spark, data_dir, ledger_location),
        read_usable_closes(spark, data_dir),
    )


@job
def owner_track_record(
    spark: SparkSession,
    data_dir: str,
    min_occasions: int = 5,
    ledger_location: str | None = None,
) -> DataFrame:
    """Score owners by how often their trades precede sharp price moves, relative to the overall rate."""
    return compute_owner_hit_rates(
        screened_occasions(
            ledger_from(spark, data_dir, ledger_location),
            read_usable_closes(spark, data_dir),
        ),
        min_occasions,
    )


@job
def price_fetch_ranges(
    spark: SparkSession, data_dir: str, ledger_location: str | None = None
) -> DataFrame:
    """List the tickers and date ranges for which price data must still be purchased to screen every trade."""
    return find_missing_price_ranges(
        ledger_from(spark, data_dir, ledger_location),
        read_usable_closes(spark, data_dir),
    )
