"""Backtest of a strategy that follows owners' purchases and sales, trading only after their filings are public."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingworks.analytics.prices import read_usable_closes, compute_returns
from filingworks.catalog import job
from filingworks.functions.expressions import (
    with_sql_columns,
    aliased_columns,
    non_blank,
)
from filingworks.plans.cleaning import IS_OPEN_MARKET
from filingworks.plans.ledger import ledger_from
from filingworks.scratch import materialize

_SYMBOL = "issuertradingsymbol"


def backtest_filing_strategy(
    ledger: DataFrame, closes: DataFrame, hold_closes: int = 20, max_wait_days: int = 8
) -> DataFrame:
    """Compute equal-weighted portfolio return and cumulative wealth per code (``P`` or ``S``) and day with any return.

    A position opens at the symbol's first close 1 to ``max_wait_days`` days after a filing that reports
    such a trade, and is held for ``hold_closes`` closes. Overlapping signals do not increase its weight.
    Trades are first deduplicated by symbol, filing date and code, so later steps do not scale with
    an issuer's filing count.
    """
    if hold_closes < 1:
        raise ValueError(
            f"a position is held for at least one close, not {hold_closes}"
        )
    returns = materialize(compute_returns(closes))
    trades = ledger.where(
        f"{IS_OPEN_MARKET} AND trans_shares > 0 AND trans_pricepershare > 0 AND {non_blank(_SYMBOL)}"
    )
    earliest_filing_date = (
        f"greatest(date_sub(price_date, {max_wait_days:d}), previous_date)"
    )
    next_closes = with_sql_columns(
        returns,
        filing_date=f"explode(sequence({earliest_filing_date}, date_sub(price_date, 1)))",
    )
    portfolio_returns = (
        trades.select(_SYMBOL, "filing_date", "trans_code")
        .distinct()
        .join(next_closes, [_SYMBOL, "filing_date"])
        .selectExpr(
            _SYMBOL,
            "trans_code",
            f"explode(sequence(close_no + 1, close_no + {hold_closes:d})) AS close_no",
        )
        .distinct()
        .join(returns, [_SYMBOL, "close_no"])
        .groupBy("trans_code", "price_date")
        .agg(*aliased_columns(n_held="count(*)", day_return="avg(change)"))
    )
    market_returns = (
        returns.where("change IS NOT NULL")
        .groupBy("price_date")
        .agg(*aliased_columns(market_return="avg(change)"))
    )
    daily_returns = (
        with_sql_columns(market_returns, trans_code="explode(array('P', 'S'))")
        .join(portfolio_returns, ["trans_code", "price_date"], "left")
        .selectExpr(
            "trans_code",
            "price_date",
            "coalesce(n_held, 0) AS n_held",
            "coalesce(day_return, 0) AS day_return",
            "market_return",
        )
    )
    cumulative_window = Window.partitionBy("trans_code").orderBy("price_date")
    with_wealth = daily_returns.withColumn(
        "wealth", F.product(1 + daily_returns.day_return).over(cumulative_window)
    )
    return with_wealth.withColumn(
        "peak_wealth", F.greatest(F.max("wealth").over(cumulative_window), F.lit(1.0))
    )


@job
def follow_filings_backtest(
    spark: SparkSession,
    data_dir: str,
    hold_closes: int = 20,
    ledger_location: str | None = None,
) -> DataFrame:
    """Backtest the daily returns of holding the stocks that insiders bought or sold."""
    return backtest_filing_strategy(
        ledger_from(spark, data_dir, ledger_location),
        read_usable_closes(spark, data_dir),
        hold_closes,
    )
